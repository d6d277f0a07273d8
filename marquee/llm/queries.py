"""Named jobs over the tables of a folder: each takes ``(spark, folder)`` and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (exact_dedup, licences, mixing, near_dedup, packing, phrases, quality, secrets,
                         sharding, spelling, tokens, warc)
from marquee.session import scratch_folder

TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 16 with nearly equal bytes; equal texts share a shard."""
    return sharding.assign_shards(table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the row that stays of its text."""
    return exact_dedup.copy_report(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its WARC record, written to archives and read back through their index."""
    archives = scratch_folder(spark, "archives")
    index = warc.write_archives(table(spark, folder, "pages"), archives, captured="2024-01-01T00:00:00Z")
    return warc.read_records(index, archives).drop("payload")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every whole document, and whether it passes 1,024 tokens."""
    counted = tokens.count_tokens(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_path())
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every tokenised document and its place in sequences of 2,048 tokens."""
    return packing.pack(packing.document_pieces(table(spark, folder, "documents"), tokenizer_path()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document, the base rules, and the trees' verdict."""
    docs = table(spark, folder, "documents")
    trees = quality.train_quality(docs, table(spark, folder, "labels"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"]
    return quality.judge_quality(docs.select("doc_id", "text"), trees).select("doc_id", *[F.col(f"quality.{n}") for n in names])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix of sources takes of every document."""
    return mixing.mix_report(table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates and the document that stays of it."""
    return near_dedup.near_duplicates(table(spark, folder, "documents")).drop("text_key")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence that a document names or quotes, with its best score."""
    return licences.scan_licences(table(spark, folder, "documents"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every frequent word of the documents with the word that it is probably a variant of."""
    return spelling.spelling_variants(table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the positions of passwords, tokens, keys and the parts that go with them."""
    return secrets.scan_secrets(table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, folder, "documents"))
