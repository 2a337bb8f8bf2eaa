"""Every stage of the corpus pipeline takes odd documents: nulls, empty texts, repeated rows and columns named like its own."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

#: Columns that the stages' operators work with or return.
CLASHING = ["class_id", "id", "key", "digest", "host", "kept", "n_words", "_id", "_removed", "n_lines", "item_id", "windows", "hash", "label", "part", "start", "ids"]
SCHEMA = "doc_id long, text string, source string, n_chars int, " + ", ".join(f"{c} string" for c in CLASHING)


def made_up(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def question():
    return made_up(random.Random(1), 20)


@pytest.fixture(scope="module")
def input_dir(spark, question, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("benchmark"))
    spark.createDataFrame([(1, question), (2, None), (None, "x")], "item_id long, text string").write.parquet(folder + "/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def texts(question):
    rng = random.Random(2)
    clean, copied = made_up(rng, 80), made_up(rng, 80)
    leaky = made_up(rng, 40) + " " + question
    # Ids 3 and 4 are equal texts, 6 is a repeated row, and one row has no id.
    return [(1, None), (2, ""), (3, copied), (4, copied), (5, leaky), (6, clean), (6, clean), (7, made_up(rng, 5000)), (None, made_up(rng, 50))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i == 7 else "host", len(t or ""), *CLASHING) for i, t in texts], SCHEMA)


KEPT = {
    "quality_rules": [None, 3, 4, 5, 6, 6, 7],
    "line_deduplication": [None, 1, 2, 3, 4, 5, 6, 6, 7],
    "near_deduplication": [None, 1, 3, 5, 6, 7],
    "benchmark_decontamination": [None, 1, 2, 3, 4, 6, 6, 7],
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_takes_odd_documents(spark, docs, texts, input_dir, name, stage):
    result = stage(spark, docs, input_dir)
    rows = result.collect()
    if name == "token_packing":
        starts = [r["doc_id"] for r in rows if r["start"] == 0]
        assert sorted(starts, key=str) == sorted((i for i, _ in texts), key=str)
        return
    assert result.columns == docs.columns
    assert sorted((r["doc_id"] for r in rows), key=lambda i: (i is not None, i)) == KEPT[name]
    assert all(r[c] == c for r in rows for c in CLASHING)
    if name == "line_deduplication":
        assert {r["doc_id"]: r["text"] for r in rows} == {**dict(texts), 4: ""}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_takes_an_empty_table(spark, docs, input_dir, name, stage):
    assert stage(spark, docs.limit(0), input_dir).count() == 0
