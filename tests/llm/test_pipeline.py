"""The corpus pipeline over whole tables: columns with names that stages use, and no documents at all."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quill.sources.tables import read_table

CLASHING = ["copies", "toxic", "poor", "n_lines", "n_removed", "target", "class_id"]


@pytest.mark.parametrize("rows", ["all", "none"])
def test_pipeline_keeps_columns_and_survives_an_empty_table(spark, tables_small, scratch, rows):
    documents = read_table(spark, tables_small, "documents").drop("n_chars")
    documents = documents.select("*", *((F.col("doc_id") * 10 + i).alias(c) for i, c in enumerate(CLASHING)))
    documents.where(F.lit(rows == "all")).write.parquet(f"{scratch}/documents.parquet")
    read_table(spark, tables_small, "labels").write.parquet(f"{scratch}/labels.parquet")
    encoded = corpus_pipeline.run(spark, scratch)
    assert encoded.columns[: len(documents.columns)] == documents.columns
    found = encoded.collect()
    assert bool(found) == (rows == "all")
    for r in found:
        assert [r[c] for c in CLASHING] == [r.doc_id * 10 + i for i in range(len(CLASHING))] and r.n_pieces == len(r.piece_ids)
    assert len({r.doc_id for r in found}) <= documents.count()
