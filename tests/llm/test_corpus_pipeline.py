"""The corpus pipeline on a few made-up documents with extra columns and NULLs."""

import os

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, print string"
ITEM = "In which of these old towns did the painter finish the last of his seven large altar pieces?"


def test_each_stage_takes_effect(spark, scratch_dir):
    english = [f"The {w} walked to the market with the others and bought {n} apples for the evening." for n, w in
               enumerate(["farmer", "teacher", "sailor", "doctor", "painter", "singer"])]
    texts = [*english, english[0], f"{ITEM} Nobody knows.", "Write to a.b@example.com about the house by the river.", None, ""]
    rows = [(i, t, "en", None, None, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{i}")
        out = spark.read.parquet(f"{scratch_dir}/{i}")
        if i < len(corpus_pipeline.STAGES) - 1:
            assert out.columns == docs.columns
        docs = out
        kept.append({r.doc_id: r for r in out.collect()})
    assert set(kept[0]) == set(range(9))
    assert set(kept[1]) == {0, 1, 2, 3, 4, 5, 7, 8}
    assert set(kept[2]) == {0, 1, 2, 3, 4, 5, 8}
    assert kept[3][8].text == "Write to [EMAIL] about the house by the river."
    assert set(kept[4]) == set(kept[3])


def test_runs_over_odd_and_empty_tables(spark, scratch_dir):
    odd = f"{os.environ['TEST_DATA_DIR']}/odd"
    assert corpus_pipeline.run(spark, odd).count() > 0
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.read.parquet(f"{odd}/benchmark.parquet").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
