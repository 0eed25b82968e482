import gzip
import random
from base64 import b32encode
from hashlib import sha1

from pyspark.sql import functions as F

from tripline.llm import main_text, mixture, url_rules, warc

PAGES = "page_id long, url string, html string, id string"


def pages_of(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], PAGES)


def test_archives_give_back_all_pages(spark, tmp_path):
    rows = [(4, "http://a.org/", "same"), (2, None, "same"), (9, "x\r\ny z", "same"), (1, "http://é", None), (3, "u", ""), (None, "u", "same"), (None, None, "alone"),
            (5, "u", "日本\r\n\r\nWARC/1.1\r\n"), (2, "again", "same"), (6, "u", "long " * 200_000)]
    streams = warc.write_archives(pages_of(spark, rows), str(tmp_path / "streams"))
    for f in streams.collect():  # one gzip stream for a whole file
        with open(f.file, "rb") as packed:
            assert packed.read().count(b"\x1f\x8b\x08\x00\x00\x00\x00\x00") <= 1
    files = warc.normalise(streams, str(tmp_path / "records"))
    got = warc.read_archives(files).collect()
    first = {"same": 2, "": 1}
    want = []
    for i, _, html in rows:
        payload = (html or "").encode()
        origin = first.get(html or "", i)
        again = None if origin == i else origin
        want.append((i, len(payload), b32encode(sha1(payload).digest()).decode(), "response" if again is None else "revisit", again,
                     payload.decode() if again is None else None))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    for f in files.collect():  # members joined are still a readable archive
        with gzip.open(f.file + ".warc.gz") as archive:
            assert sum(1 for _ in warc.records(archive)) == f.n_records
    again = warc.normalise(files.select(F.concat("file", F.lit(".warc.gz")).alias("file")), str(tmp_path / "twice"))
    assert sorted(map(tuple, warc.read_archives(again).collect()), key=str) == sorted(want, key=str)
    assert warc.archive_pages(pages_of(spark, [])).count() == 0


def plain_targets(sizes, weights, share, most):
    """Targets by handing the excess on until no source is above its most."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = {}, share * sum(sizes.values())
    while True:
        rest = [s for s in order if s not in full]
        left = total - sum(full.values())
        target = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if target[s] > most * sizes[s]]
        if not over:
            return {**full, **target}
        full |= {s: most * sizes[s] for s in over}


def test_mixture_reaches_targets(spark, docs):
    rnd = random.Random(9)
    sources = ["b", "a", "é", None, "Z", "hot"]
    rows = [(i, "w " * rnd.randrange(1, 40), "en", rnd.choice(sources) if i % 3 else "hot", 1, 1, "x") for i in range(3000)] + [(9000, None, "en", "a", 0, 1, "x"), (None, "w w", "en", "empty?", 0, 1, "x")]
    table = spark.createDataFrame(rows, docs([]).schema)
    got = mixture.mixture(table, (3, 1, 2)).join(table.select("doc_id", "source"), "doc_id").collect()
    sizes, taken, target = {}, {}, {}
    for i, t, _, s, *_ in rows:
        sizes[s] = sizes.get(s, 0) + len((t or "").split())
    for r in got:
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert r.source_size == sizes[r.source] and r.taken in (0, r.size, 2 * r.size)
    want = plain_targets(sizes, (3, 1, 2), 1.5, 2)
    for s, t in target.items():
        assert abs(t - want[s]) < 1e-6 * want[s] and abs(taken[s] - t) <= 20
    again = mixture.mixture(table.repartition(5), (3, 1, 2)).collect()
    assert sorted((r.doc_id or -1, r.taken) for r in again) == sorted((r.doc_id or -1, r.taken) for r in mixture.mixture(table, (3, 1, 2)).collect())
    copies = mixture.mixed(table, (3, 1, 2))
    assert copies.columns == table.columns
    assert copies.where("doc_id is not null").agg(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0] == sum(taken.values())
    assert mixture.mixture(docs([]), (3, 1, 2)).count() == 0 and mixture.mixed(docs([(1, None), (2, "")]), (1,)).count() <= 2


def test_url_rules(spark):
    rules = (("org/", "allow"), ("example.org/es/", "block"), ("com/de/", "block"))
    urls = {1: "http://A.Example.ORG/es/x?q#f", 2: "https://example.org/en", 3: "http://notexample.org/es/", 4: "http://x.com/de", 5: "http://x.com/de/1", 6: None, 7: "no-host/de/",
            8: "http://org", 9: "ftp://a.org?b/es/", 10: "http://x.com://y/de/"}
    pages = spark.createDataFrame([(i, u, "x") for i, u in urls.items()], "page_id long, url string, host string")
    labels = spark.createDataFrame([], "id long, bad boolean")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, labels, rules).collect()}
    assert got == {1: ("a.example.org", "/es/x", "example.org/es/", "block"), 2: ("example.org", "/en", "org/", "allow"),
                   3: ("notexample.org", "/es/", "org/", "allow"), 4: ("x.com", "/de", None, "allow"), 5: ("x.com", "/de/1", "com/de/", "block"),
                   6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("org", "", None, "allow"), 9: ("a.org", "", None, "allow"),
                   10: ("x.com:", "//y/de/", None, "allow")}


def test_mined_url_rules_find_bad_combinations(spark):
    rnd = random.Random(10)
    rows = []
    for i in range(2000):  # made up: bets are bad, and so are downloads of one host
        host, start = rnd.choice(["news", "bets", "files", "shop"]), rnd.choice(["en", "download", "de"])
        rows.append((i, f"https://{host}.example.net/{start}/{rnd.randrange(500)}", host == "bets" or (host, start) == ("files", "download")))
    pages = spark.createDataFrame([r[:2] for r in rows], "page_id long, url string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 2], "id long, bad boolean")
    got = url_rules.judge_urls(pages, labels, ()).collect()
    held_out = [(r.verdict == "block") == rows[r.page_id][2] for r in got if r.page_id % 2 == 0]
    assert sum(held_out) / len(held_out) > 0.99
    assert {tuple(sorted(r.mined)) for r in got if r.mined} == {("host:bets",), ("host:files", "path:download")}


PAGE = """<html><head><title>T</title></head><body class="has-sidebar"><header><div>Site</div><ul><li><a href=x>Home</a></ul></header>
<div class="cookie-notice">We use cookies, accept all of them, please, now.</div><div id="content"><div class="post-header"><h1>Big &amp; title</h1><span>by me</span></div>
<div class="body"><p>First part, with commas, and <a href="y">a link</a> inside.<p>Second <b>bold</b>&nbsp;text<br>new   line
<ul><li>one<li>two</ul></div><div class="share">Share this</div></div>
<div class=sidebar><p>Side text, that is, rather, long, with, many, commas, and words.</div>
<section id="comments"><p>Nice post, I, really, liked, it, a lot, indeed, yes.</section><form>Name <input></form><footer>&copy; me</footer><script>if(a<b)"</p>"</script>"""


def test_main_text():
    assert main_text.main_text(PAGE).split("\n") == [
        "Big & title", "First part, with commas, and a link inside.", "Second bold text new line", "one", "two"]
    cases = {None: "", "": "", "plain text": "plain text", "<p>a<p>b": "a\nb", "<!-- x": "", "<div>a</div>b": "a\nb", "a < b and c > d": "a < b and c > d",
             "<p>x</p><script>y": "x", "<article><p>It.</p></article><nav><p>Much, longer, menu</nav>": "It.", "&amp;amp; &#233;": "&amp; é"}
    assert {h: main_text.main_text(h) for h in cases} == cases
    assert main_text.main_text("<div>" * 50_000 + "deep") == "deep"
    assert main_text.main_text("<p>a, b</p>" * 20_000).count("\n") == 19_999


PROSE = [f"Paragraph {i} tells at some length, and with a comma, what happened." for i in range(10)]


def test_main_text_within_wrappers_named_otherwise():
    paragraphs = "".join(f"<p>{p}</p>" for p in PROSE)
    side = "<div class=sidebar><p>Side text that is about as long as a paragraph.</p></div><div class=comments>" + "<p>A reader liked this article very much.</p>" * 40 + "</div>"
    for start, end in (("<form id=aspnetForm>", "</form>"), ("<div class='elementor-widget-container'>", "</div>"), ("<div class='sidebar-right'>", "</div>"),
                       ("<form><div class='page sidebar-right'>", "</div></form>"), ("<head><title>T</title><body>", ""), ("<div class='header-fixed'>", "</div>")):
        for tag in ("article", "div"):
            assert main_text.main_text(f"{start}<{tag}>{paragraphs}</{tag}>{side}{end}").split("\n") == PROSE, (start, tag)
    widgets = "".join(f"<div class='widget w{i}'><div class=widget-box><p>{p}</p></div></div>" for i, p in enumerate(PROSE))
    assert main_text.main_text(f"<article>{widgets}</article>{side}").split("\n") == PROSE
    assert main_text.main_text(f"<article><p>Short.</p></article><div class=sidebar>{paragraphs}</div>") == "Short."
    assert main_text.main_text(f"<div><p>Short.</p></div><footer>{paragraphs}</footer>") == "Short."
    assert main_text.main_text(f"<p>Motto</p><div class='post comments-open'><h1>Title</h1>{paragraphs}</div>").split("\n")[-11:] == ["Title", *PROSE]


def test_main_text_without_article_element():
    ten, other = "".join(f"<p>{p}</p>" for p in PROSE), "Another paragraph, similar to the ones before, follows here."
    menu = "<div><a href=a>One</a> <a href=b>Two</a></div><ul><li><a href=c>Three</a></ul>"
    for tag in ("section", "div"):
        parts = f"<div><div><h1>Title</h1></div></div><div><{tag}>{ten}</{tag}></div><div><{tag}><p>{other}</p>{menu}</{tag}></div>"
        for page in (f"{menu}{parts}", f"<div>Outside</div><main>{menu}{parts}</main>"):
            assert main_text.main_text(page).split("\n") == ["Title", *PROSE, other]


def test_extracted_columns(spark):
    got = main_text.extract_text(pages_of(spark, [(1, "u", "<p>é 😀</p>"), (1, "u", "<p>é 😀</p>"), (None, None, None)]))
    assert got.columns == ["page_id", "url", "id", "text", "n_chars"]
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "u", "x", "é 😀", 3), (1, "u", "x", "é 😀", 3), (None, None, "x", "", 0)]
