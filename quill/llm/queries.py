"""Corpus jobs over a folder of tables: ``job(spark, tables_dir)`` returns the result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.llm import fingerprints, languages, line_dedup, mixing, pieces, repeats, similarity_join, token_shards, topk_search, toxicity, url_filters
from quill.session import new_work_dir
from quill.sources.tables import read_table

#: Sites to keep or leave out, by language section.
SITE_RULES = [
    url_filters.site_rule("com", "/", "allow"),
    url_filters.site_rule("example.com", "/en/", "block"),
    url_filters.site_rule("www.example.com", "/en/", "allow"),
    url_filters.site_rule("net", "/es/", "block"),
    url_filters.site_rule("net", "/fr/", "block"),
]

#: What the toxicity chain predicts from the ``labels`` table, in order.
CATEGORIES = {"poor": "1 - quality", "toxic": "toxic"}


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding with all others."""
    rows = read_table(spark, tables_dir, "embeddings")
    return topk_search.top_k(rows, F.col("vec_id") % 20 == 0, k=20)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle fingerprints of all documents, compared with an edited text and with the next document."""
    return fingerprints.fingerprint_documents(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 150 % of the corpus, weighted 5 : 2 : 1 by source, takes of each document.

    Within a source, longer documents are likelier to be taken: short ones are more often menus and notices.
    """
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"), weight=F.log2(F.length("text") + 2))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages to keep, by site rules and spam words in host names."""
    rules = SITE_RULES + [url_filters.word_rule(w) for w in url_filters.SPAM_WORDS]
    return url_filters.filter_urls(read_table(spark, tables_dir, "pages"), rules)


def without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that ten or more sites share."""
    return line_dedup.drop_shared_lines(read_table(spark, tables_dir, "documents"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_chain(spark: SparkSession, tables_dir: str) -> toxicity.Chain:
    """A chain that first judges whether a text is poor, then whether it is toxic."""
    return toxicity.train_chain(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), CATEGORIES)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the toxicity chain says of every document: a probability and a flag per category."""
    scored = toxicity.score_texts(read_table(spark, tables_dir, "documents"), toxicity_chain(spark, tables_dir))
    return scored.select("doc_id", *(f"p_{c}" for c in CATEGORIES), *CATEGORIES)


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token shards in training order; returns where each sequence lies."""
    ranks = token_shards.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    path = new_work_dir(spark, "token_shards")
    return token_shards.write_shards(read_table(spark, tables_dir, "documents"), ranks, path)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as SentencePiece ids, with their four best segmentations, and whether decoding gives the text again."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    vocabulary = pieces.read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    decoded = pieces.decode_texts(pieces.encode_texts(documents, vocabulary), vocabulary, text_col="decoded")
    return decoded.withColumn("restored", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("text", "decoded")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of every document among near duplicates: four fifths of their five-word runs in common."""
    return similarity_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What exact removal of repeated 200-byte strings leaves of every document."""
    return repeats.remove_repeats(read_table(spark, tables_dir, "documents"), length=200).drop("kept")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by word pieces learned from three quarters of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    known = languages.train_languages(documents.where(~held_out), languages.read_pieces(tokenizer_file("piece_bpe_32k.model")))
    return languages.identify(documents.select("doc_id", held_out.alias("held_out"), "text"), known).drop("text")
