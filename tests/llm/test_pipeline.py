import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
    collect_sorted_rows,
    table,
)


def stored(spark, data_dir, rows, labels):
    docs = documents(spark, rows, ", lang STRING, source STRING").withColumn(
        "n_chars", F.length("text")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean = [
        (
            doc_id,
            generate_text(rng, 100),
            "en",
            {0: "a", 1: None}.get(doc_id % 6, "hot"),
        )
        for doc_id in range(240)
    ]
    # The password is a fake test value.
    clean += [
        (240, f"{generate_text(rng, 30)} password=madeupfortests", None, "a"),
        (241, generate_text(rng, 9_000), "en", None),
    ]
    low_quality = [
        (doc_id, generate_text(rng, 50).replace(" ", "### "), "en", "a")
        for doc_id in range(300, 310)
    ]
    low_quality += [
        (doc_id, text, "en", "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS, 400)
    ]
    duplicates = [
        clean[0],
        (500, *clean[1][1:]),
        (501, make_near_duplicate(rng, clean[2][1], 1), "en", "a"),
        (None, *clean[3][1:]),
    ]
    labels = [(doc_id, int(doc_id < 300)) for doc_id in [*range(240), *range(300, 305)]]
    docs = original = stored(spark, tmp_path, clean + low_quality + duplicates, labels)

    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == original.dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        outputs[name] = docs.collect()

    assert len(outputs["quality_rules"]) == len(clean + duplicates)
    assert sorted(row.doc_id for row in outputs["near_duplicates"]) == list(range(242))
    redacted = set(outputs["secret_scan"]) - set(outputs["near_duplicates"])
    assert [
        (row.text.split()[-1], row.n_chars - len(row.text)) for row in redacted
    ] == [("password=[SECRET]", 0)]
    assert set(outputs["source_mixing"]) <= set(outputs["secret_scan"])
    assert sum(row.source != "hot" for row in outputs["source_mixing"]) == 82
    assert sum(
        row.source == "hot" for row in outputs["source_mixing"]
    ) == pytest.approx(120, abs=12)
    assert {row.doc_id for row in outputs["packing"]} == {
        row.doc_id for row in outputs["source_mixing"]
    }


def test_pipeline_handles_empty_input(spark, tmp_path):
    stored(spark, tmp_path, [], [])
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "sequence_id"
        )
        == []
    )
