"""The pipeline on made-up documents with nulls, copies, junk and a clashing column."""

import random

import corpus_pipeline


def test_each_stage_acts_on_what_the_last_one_kept(spark, tmp_path):
    draw = random.Random(8)
    text = lambda: " ".join(f"word{draw.randint(0, 400)}" for _ in range(80))
    good = [text() for _ in range(160)]
    rows = [(i, t, "en", f"s{i % 3}", len(t), "x") for i, t in enumerate(good)]
    rows += [(170, good[0], "en", "s0", 1, None), (171, good[1] + " end", None, "s1", None, None), (None, text(), "en", None, 600, None), (None, text(), "en", None, 600, None)]
    rows += [(200 + i, text() + " dreadful vile nasty awful rotten", "en", "s1", 600, "") for i in range(90)] + [(300, None, "en", "s2", 0, ""), (301, "# " * 50, "en", "s2", 100, "")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, rules string, quality int")
    extra = {r[0]: (r[5], 7) for r in rows}
    labels = spark.createDataFrame([(i, 1, int(i >= 200)) for i in [*range(130), *range(200, 280)]] + [(None, 1, 1), (5000, None, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept, expected = {}, docs.count()
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        kept[name] = sorted((r.doc_id for r in docs.select("doc_id").collect()), key=lambda i: -1 if i is None else i)
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "rules", "quality"]
            assert all((r.rules, r.quality) == extra.get(r.doc_id, (None, 7)) for r in docs.collect())
    clean = [None, None, *range(160), 170, 171]
    assert kept["quality rules"] == [*clean, *range(200, 290)]
    missed = [i for i in kept["quality classifier"] if i is not None and i >= 200]
    assert kept["quality classifier"] == clean + missed and len(missed) <= 4
    assert kept["near-duplicates"] == [None, None, *range(160), *missed]
    assert set(kept["source mix"]) <= set(kept["near-duplicates"]) and len(kept["source mix"]) > 40
    assert set(kept["packing"]) == set(kept["source mix"])


def test_empty_table_gives_no_sequences(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
