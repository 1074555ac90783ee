"""The corpus pipeline end to end, on the documents and on a small table of odd rows."""

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    say = lambda word, n=30: " ".join(f"the {word} house of number and {word}{i} water" for i in range(n))
    leak = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    rows = [(1, say("red"), "en"), (2, say("red"), "en"), (3, None, "en"), (4, "12 34", None), (5, say("blue") + " " + leak, "en"),
            (6, say("green") + "\n" + say("red"), "en"), (7, "das haus der " + say("wasser und"), "de"), (7, None, "de")]
    rows.append(rows[6])
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, lang string, n_chars long, `row` string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    items = spark.createDataFrame([(1, leak)], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "n_chars", "row"]
        docs.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        left[name] = sorted(r.doc_id for r in docs.collect())
    assert left["languages"] == [1, 2, 5, 6, 7, 7]
    assert left["lines"] == [1, 5, 6, 7, 7]
    assert left["near_duplicates"] == [1, 5, 6, 7]
    assert left["benchmark"] == [1, 6, 7]
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [1, 6, 7]


def test_documents(spark, sf0001):
    got = corpus_pipeline.run(spark, sf0001).collect()
    assert 50 < len(got) <= 200 and all(r.n_tokens == len(r.ids) for r in got)
