"""The corpus pipeline over small tables with nulls and repeated rows."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_keeps_repeated_rows_and_odd_texts(spark, texts, scratch):
    rows = [(i, text, "en", "made up", 0) for i, text in texts.items()]
    rows += [rows[0], rows[3], (None, texts[5], None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    item = " ".join(texts[13].split()[100:120])
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    found = [(row.doc_id, row.decoded) for row in corpus_pipeline.run(spark, scratch).collect()]
    # The copies 2 and 3 of text 1 and the text with a benchmark item go.
    assert sorted(i or 0 for i, _ in found) == [0, 1, 1, 4, 4, 5, 6, 7, 8, 10, 11, 12, 14]
    assert all(text == texts[i] for i, text in found if i in (1, 4, 8))


def test_pipeline_of_nothing(spark, scratch):
    for name, schema in {
        "documents": "doc_id long, text string, lang string, source string, n_chars long",
        "labels": "doc_id long, quality int, toxic int",
        "benchmark": "item_id long, text string",
    }.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
