"""Blocking and allowing web addresses, by given rules and by mined ones.

Given rules name a host, with all of its subdomains, and the start of a path.
For addresses that none of them fits, rules are mined from labelled ones:
FP-growth finds combinations of host and path tokens that are frequent among
them, and those that nearly always come with a bad label become rules.  An
inverted index from token to rules finds the ones that fit an address.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.storage import keep

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"
#: Marks a bad address among the tokens; no token has a space.
BAD = " bad"
#: Rules up to this number are sent to every task.
MOST_INDEXED = 100_000


def host(url: Column) -> Column:
    """Lower-case host: what follows the first ``://``, up to ``/``, ``?``, ``#`` or the end; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct ``(rule, verdict)`` of the longest rule that fits, or null.

    A rule such as ``example.org/es/`` fits its host and all subdomains if
    the path starts with the rule's.  Of rules of one length, the first wins.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(reversed(rules), key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of an address: labels and parts of its host, and words of its path."""
    of_host = F.transform(F.filter(F.split(host, r"[.:-]"), lambda t: t != ""), lambda t: F.concat(F.lit("host:"), t))
    of_path = F.transform(F.filter(F.split(F.lower(path), r"[\s/._-]+"), lambda t: t != ""), lambda t: F.concat(F.lit("path:"), t))
    return F.array_distinct(F.concat(of_host, of_path))


def mined_rules(labelled: DataFrame, min_rows: int, min_confidence: float) -> DataFrame:
    """Token combinations that foretell a bad address, as rows ``(antecedent, confidence)``.

    ``labelled`` has ``tokens`` and the boolean ``bad``.  A rule's tokens come
    with a bad label in at least ``min_rows`` addresses, however many there are,
    and in a share of ``min_confidence`` of theirs.  Of rules with others within
    them, only those others stay.

    Each item of an antecedent is an array of tokens that always occur
    together, any of which will do.  FP-growth takes them as one token.  It isn't
    shown tokens with too few bad addresses, nor those that are rules alone, so
    a long address that repeats has few combinations.
    """
    rows = keep(labelled.select(F.monotonically_increasing_id().alias("row"), "tokens", "bad"), "url-tokens")
    each = rows.select("row", "bad", F.explode("tokens").alias("token"))
    # Tokens with the same number and the same sums of row hashes occur in the same rows.
    hashes = [F.sum(F.xxhash64("row", F.lit(seed)).cast("decimal(20,0)")).alias(f"hash{seed}") for seed in (1, 2)]
    counts = each.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("n_bad"), *hashes)
    together = keep(counts.where(F.col("n_bad") >= min_rows).groupBy("n", "n_bad", "hash1", "hash2").agg(
        F.array_sort(F.collect_set("token")).alias("group")).withColumn("confidence", F.col("n_bad") / F.col("n")), "url-token-groups")
    alone = F.col("confidence") >= min_confidence
    single = together.where(alone).select(F.array("group").alias("antecedent"), "confidence")

    named = together.where(~alone).select(F.get("group", F.lit(0)).alias("token"), "group")
    items = each.join(named, "token").groupBy("row").agg(F.collect_set("token").alias("items"), F.bool_or("bad").alias("bad"))
    items = keep(items.select(F.when(F.col("bad"), F.array_append("items", F.lit(BAD))).otherwise(F.col("items")).alias("items")), "url-items")
    total = items.count()
    if not total:
        return single
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (min_rows - 0.5) / total), minConfidence=min_confidence).fit(items)
    found = keep(model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD))).select(
        F.array_sort("antecedent").alias("antecedent"), "confidence"), "url-rules")
    subsets = F.aggregate("antecedent", F.array(F.array().cast("array<string>")),
                          lambda known, token: F.concat(known, F.transform(known, lambda s: F.array_append(s, token))))
    longer = found.select("antecedent", F.explode(subsets).alias("part")).where(F.size("part") < F.size("antecedent")).join(
        found.select(F.col("antecedent").alias("part")), "part", "left_semi")
    shortest = found.join(longer.select("antecedent").distinct(), "antecedent", "left_anti")
    parts = shortest.select("antecedent", "confidence", F.explode("antecedent").alias("token")).join(named, "token")
    return single.unionByName(parts.groupBy("antecedent", "confidence").agg(F.collect_list("group").alias("groups")).select(
        F.col("groups").alias("antecedent"), "confidence"))


def fitting_mined_rules(read: DataFrame, rules: DataFrame) -> DataFrame:
    """``read`` with ``mined``: for each address the tokens of a mined rule that fits, or null.

    An inverted index files each rule under the tokens of its first item only,
    as an address that it fits has one of them.  A small index travels as one
    value; with more rules, addresses and rules meet in a join.
    """
    filed = rules.select(F.explode(F.get("antecedent", F.lit(0))).alias("token"), "antecedent")

    def fits(rule: Column) -> Column:
        return F.forall(rule, lambda group: F.arrays_overlap(group, F.col("tokens")))

    def matched(rule: Column) -> Column:
        return F.transform(rule, lambda group: F.get(F.array_intersect(group, F.col("tokens")), F.lit(0)))

    if filed.count() > MOST_INDEXED:
        rows = keep(read.withColumn("row", F.monotonically_increasing_id()), "url-addresses")
        candidates = rows.select("row", "tokens", F.explode("tokens").alias("token")).join(filed, "token")
        mined = candidates.where(fits(F.col("antecedent"))).groupBy("row").agg(F.min(matched(F.col("antecedent"))).alias("mined"))
        return rows.join(mined, "row", "left").drop("row")
    by_token = filed.groupBy("token").agg(F.collect_list("antecedent").alias("rules"))
    index = keep(by_token.agg(F.map_from_entries(F.collect_list(F.struct("token", "rules"))).alias("index")), "url-index")
    candidates = F.flatten(F.transform("tokens", lambda t: F.coalesce(F.col("index")[t], F.array().cast("array<array<array<string>>>"))))
    return read.withColumn("index", index.scalar()).withColumn(
        "mined", F.array_min(F.transform(F.filter(candidates, fits), matched))).drop("index")


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str]], min_rows: int = 20, min_confidence: float = 0.8,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict on every address.

    ``labels`` has rows ``(id, bad)`` for some of the pages.  Returns one row
    per page: its id, ``host``, ``path``, the given ``rule`` that fits (else
    null), ``verdict`` (``allow`` or ``block``: the rule's, else that of the
    mined rules) and ``mined``, the tokens of a mined rule that fits.
    Addresses that are null or lack ``://`` have an empty host and path and
    are allowed, as are all without any rule.  Pages with a null id are judged
    but have no label, and repeated pages and labels count each time.
    """
    url = F.col(url_col)
    read = pages.select(F.col(id_col).alias("id"), host(url).alias("host"), path(url).alias("path"))
    read = read.withColumn("tokens", tokens(F.col("host"), F.col("path")))
    known = labels.select(F.col("id").alias("labelled"), "bad")
    mined = keep(mined_rules(read.join(known, F.col("id") == F.col("labelled")), min_rows, min_confidence), "mined-url-rules")
    given = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = fitting_mined_rules(read, mined).withColumn("given", given)
    return judged.select(
        F.col("id").alias(id_col), "host", "path", F.col("given.rule").alias("rule"),
        F.coalesce("given.verdict", F.when(F.col("mined").isNotNull(), BLOCK).otherwise(ALLOW)).alias("verdict"), "mined")
