"""Line deduplication in the corpus pipeline keeps columns that are named like its own working ones."""

from __future__ import annotations

import corpus_pipeline


def test_extra_columns_survive_line_deduplication(spark):
    # Made-up documents: the second repeats the first one's line.
    line = "one two three four five six seven eight nine"
    schema = "doc_id long, text string, n_chars long, n_lines int, n_removed_lines string, _id long, _removed int"
    docs = spark.createDataFrame([(1, line, 44, 5, "x", 6, 7), (2, line + "\nown words", 54, 8, "y", 9, None), (3, None, None, None, None, None, None)], schema)
    got = corpus_pipeline.line_deduplication(spark, docs, "")
    assert got.schema.names == docs.schema.names
    assert sorted(map(tuple, got.collect())) == [(1, line, 44, 5, "x", 6, 7), (2, "own words", 9, 8, "y", 9, None), (3, None, None, None, None, None, None)]
