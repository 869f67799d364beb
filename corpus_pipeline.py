"""From raw documents to token ids: five stages, each written and read again.

Toxic documents go, then boilerplate lines, then all but one document of each
group of near duplicates. What is left is mixed to source weights and encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.llm import line_dedup, mixing, pieces, queries, similarity_join, toxicity
from quill.session import new_work_dir
from quill.sources.tables import read_table


def packed(docs: DataFrame) -> DataFrame:
    """What the operators read, and all columns but the text in ``_row``, safe from columns that they add."""
    return docs.select("doc_id", "source", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("_row"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*(F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain, trained on the labelled ones, does not flag."""
    chain = toxicity.train_chain(docs, read_table(spark, sf_dir, "labels"), queries.CATEGORIES)
    return unpacked(toxicity.score_texts(packed(docs), chain).where(~F.col("toxic")), docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many sites share; ``n_chars``, if there, follows the text."""
    left = line_dedup.drop_shared_lines(packed(docs))
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("_row.n_chars"))
        left = left.withColumn("_row", F.col("_row").withField("n_chars", length))
    return unpacked(left, docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest id, or any if none has an id."""
    return similarity_join.first_of_each_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or twice."""
    # repeated rows are taken alike, so one of them tells how often
    copies = mixing.mix_sources(docs.select("doc_id", "source", "text")).where("copies > 0").select("doc_id", "source", "text_hash", F.col("copies").alias("_times")).distinct()
    same = (
        F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")) & F.col("d.source").eqNullSafe(F.col("m.source"))
        & (F.xxhash64("d.text") == F.col("m.text_hash"))
    )
    taken = docs.alias("d").join(copies.alias("m"), same).select("d.*", "_times")
    return taken.withColumn("_times", F.explode(F.sequence(F.lit(1), "_times"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their SentencePiece ids."""
    return pieces.encode_texts(docs, pieces.read_vocabulary(queries.tokenizer_file("piece_bpe_32k.model")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; a lost executor costs part of one stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"pipeline_{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
