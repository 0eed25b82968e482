"""The whole pipeline on a small corpus that is made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = """time year people way day man thing woman life child world school state family student group country problem hand part place case week
company system program question work government number night point home water room mother area money story fact month lot right study book eye job word
business issue side kind head house service friend father power hour game line end member law car city community name president team minute idea body
information back parent face others level office door health person art war history party result change morning reason research girl guy moment air
teacher force education""".split()


def _prose(pick, n=120):
    words = [pick.choice(VOCABULARY) for _ in range(n)]
    return " ".join(w + pick.choice(["", "", "", "", ",", "."]) for w in words)


def _write(spark, folder, docs, items):
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in docs], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_only_clean_documents_reach_the_token_files(spark, tmp_path, vocabularies):
    pick = random.Random(8)
    clean = [(i, _prose(pick)) for i in range(80)]
    item = _prose(pick, 40)
    bad = {100: "spam " * 200, 101: "too short", 102: None, 103: "", 104: clean[3][1], 105: clean[3][1], 106: f"{_prose(pick)} {item} {_prose(pick)}"}
    _write(spark, str(tmp_path), clean + list(bad.items()), [("b1", item)])
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    got = {r.doc_id for r in rows}
    assert got <= {i for i, _ in clean} and len(got) >= 76 and 3 in got
    # The mix takes half as many words again as there are, so some documents are there twice.
    assert len(got) < len(rows) < 2 * len(got)
    rows.sort(key=lambda r: r.start)
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:n]) for n in range(len(rows))]


def test_no_documents(spark, tmp_path, vocabularies):
    _write(spark, str(tmp_path), [], [("b1", "some words of an item")])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
