"""Credentials in texts, found by their form and by the parts that stand near them.

Some secrets give themselves away: a value assigned to ``password``, an access
key with its fixed prefix, a long run of hex digits.  Others are weak
candidates, such as a user name, a web address or a random-looking word.  Alone
they mean little, but an identifier, a secret and the endpoint that takes them
are often written down together.  So an interval join looks for the other
parts within reach of each weak candidate, and reports it only if they are
there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.storage import keep

ASSIGN, ACCESS, HEX = "assign", "access", "hex"
IDENTIFIER, SECRET, ENDPOINT = "identifier", "secret", "endpoint"

#: Pattern of each kind, and the part of a credential that it is.
PATTERNS = {
    ASSIGN: (SECRET, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    ACCESS: (IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    HEX: (SECRET, r"[0-9a-f]{24,}"),
    "login": (IDENTIFIER, r"""(?i)(?<![a-z0-9])(?:user(?:name|_?id)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[a-z0-9@._-]{3,}"""),
    "key": (SECRET, r"""(?<![^\s"'`(<>])[A-Za-z0-9+/]{32,}+={0,2}(?![^\s"'`)<>,.;])"""),
    "address": (ENDPOINT, r"""(?i)(?<![a-z0-9+.-])[a-z][a-z0-9+.-]*+://[^\s"'<>]+"""),
}
#: Texts without any of these, in lower case, have no match of a kind.  Looking for them is much cheaper.
SIGNS = {
    ASSIGN: ("password", "passwd", "secret", "token", "apikey", "api_key"),
    ACCESS: ("akia",),
    "login": ("user", "login", "client", "account"),
    "address": ("://",),
}
#: All matches of the other kinds have this.
LONG_RUN = "[A-Za-z0-9+/]{24}"
#: Kinds that are reported wherever they stand.
SURE = (ASSIGN, ACCESS, HEX)
LEAST_ASSIGNED = 6
#: Characters between the starts of parts that belong together.
REACH = 300


def _found(text: Column, lower: Column, kind: str) -> Column:
    """Array of ``(gap, found)``: each match and the number of characters since the one before, or null."""
    pattern = PATTERNS[kind][1]
    may_match = reduce(Column.__or__, [lower.contains(sign) for sign in SIGNS.get(kind, ())] or [text.rlike(LONG_RUN)])
    between = F.when(may_match, F.split(text, pattern, -1))
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(between, lambda t: F.length(t).cast("long"))
    return F.when(F.size(between) > 1, F.arrays_zip(gaps.alias("gap"), matches.alias("found")))


def _plausible(kind: Column, found: Column) -> Column:
    """Whether a match has what its pattern can't ask for."""
    assigned = F.length(F.regexp_extract(found, PATTERNS[ASSIGN][1], 2)) >= LEAST_ASSIGNED
    mixed = found.rlike("[a-z]") & found.rlike("[A-Z]") & found.rlike("[0-9]")
    return F.when(kind == ASSIGN, assigned).when(kind == "key", mixed).otherwise(True)


def _linked(spans: DataFrame, reach: int) -> DataFrame:
    """Weak candidates whose complementary parts stand within ``reach`` characters.

    Spans meet in stretches of ``reach`` characters, which hold few of them
    however many their text has.
    """
    stretch = F.floor(F.col("start") / reach)
    weak = spans.where(~F.col("kind").isin(*SURE)).withColumn("stretch", stretch)
    near = spans.select(F.col("row").alias("near_row"), F.col("part").alias("near_part"), F.col("kind").alias("near_kind"),
                        F.col("start").alias("near_start"), F.col("end").alias("near_end"),
                        F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("near_stretch"))
    pairs = weak.join(near, (F.col("row") == F.col("near_row")) & (F.col("stretch") == F.col("near_stretch"))
                      & (F.abs(F.col("start") - F.col("near_start")) <= reach))
    apart = (F.col("near_end") <= F.col("start")) | (F.col("end") <= F.col("near_start"))

    def has(part: str) -> Column:
        return F.bool_or(apart & (F.col("near_part") == part))

    known = F.bool_or(~apart & F.col("near_kind").isin(*SURE))
    found = pairs.groupBy(*spans.columns).agg(known.alias("known"), has(IDENTIFIER).alias("id"), has(SECRET).alias("secret"))
    complete = F.when(F.col("part") == IDENTIFIER, F.col("secret")).when(F.col("part") == SECRET, F.col("id")).otherwise(F.col("id") & F.col("secret"))
    return found.where(~F.col("known") & complete).select(*spans.columns)


def find_credentials(docs: DataFrame, reach: int = REACH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of credentials in every text: rows ``(id, spans)``.

    ``spans`` is an array of ``(start, rank, end, kind)`` in order, with
    positions in characters, the end excluded, and the kind's rank in
    :data:`PATTERNS`.  Matches of one kind don't overlap.  An assigned value
    has at least six characters.  A weak candidate is reported if its
    complementary parts start within ``reach`` characters: for an identifier a
    secret, for a secret an identifier, and for an endpoint both.  Null and
    empty texts have no spans; there is one row per input row, repeats and null
    ids included.
    """
    read = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.lower(text_col).alias("lower"))
    texts = keep(read.select("row", "id", *[_found(F.col("text"), F.col("lower"), kind).alias(kind) for kind in PATTERNS]), "credential-texts")
    # A running sum of gaps and matches gives positions in one pass over a text's matches.
    before = Window.partitionBy("row", "kind").orderBy("at")
    matches = texts.select("row", F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(part).alias("part"), F.lit(rank).alias("rank"), F.col(kind).alias("matches"))
        for rank, (kind, (part, _)) in enumerate(PATTERNS.items())])).alias("of")).where("of.matches is not null")
    matches = matches.select("row", "of.kind", "of.part", "of.rank", F.posexplode("of.matches").alias("at", "m")).where("m.found is not null")
    ends = matches.select("row", "kind", "part", "rank", "m.found", F.sum(F.col("m.gap") + F.length("m.found")).over(before).alias("end"))
    spans = keep(ends.where(_plausible(F.col("kind"), F.col("found"))).select(
        "row", "kind", "part", "rank", (F.col("end") - F.length("found")).alias("start"), "end"), "credential-spans")

    reported = spans.where(F.col("kind").isin(*SURE)).unionByName(_linked(spans, reach))
    by_text = reported.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "end", "kind"))).alias("spans"))
    none = F.array().cast(by_text.schema["spans"].dataType)
    return texts.select("row", "id").join(by_text, "row", "left").select(F.col("id").alias(id_col), F.coalesce("spans", none).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
