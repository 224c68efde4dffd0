"""The stages that leave out documents, on made-up rows with missing and repeated identifiers."""

import os

import corpus_pipeline
from landfall.sources.scratch import materialize

LEAKED = "what is the tallest of the seven hills near the old harbour town"
LONG = " ".join(f"word{i}" for i in range(60))


def test_stages_decide_by_row(spark, scratch):
    spark.createDataFrame([(1, LEAKED)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    rows = [(None, "a copy"), (None, "a copy"), (7, "a  copy"), (None, "no id"), (None, "no id"),
            (3, LONG), (None, LONG + " end"), (3, "clean"), (3, "so " + LEAKED), (None, "and " + LEAKED + " again"), (4, "clean")]
    docs = spark.createDataFrame([(k, i, t) for k, (i, t) in enumerate(rows)], "row_key long, doc_id long, text string")
    for stage in (corpus_pipeline.one_of_each_text, corpus_pipeline.one_of_each_component, corpus_pipeline.free_of_benchmarks):
        docs = materialize(stage(spark, docs, scratch))
    assert docs.columns == ["row_key", "doc_id", "text"]
    assert {(r.doc_id, r.text) for r in docs.collect()} == {(7, "a  copy"), (None, "no id"), (3, LONG), (3, "clean")}
    assert docs.count() == 4
