"""The corpus jobs: each operator over the tables of a folder, as (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.archives import capture_index, write_archives
from salescope.llm.common import documents, scratch_path
from salescope.llm.exact import exact_duplicates
from salescope.llm.language import held_out, identify_languages, learn_languages
from salescope.llm.licenses import find_licenses
from salescope.llm.minhash import similar_texts
from salescope.llm.mixing import mixture
from salescope.llm.packing import pack_documents
from salescope.llm.phrases import phrases
from salescope.llm.private_data import KINDS, find_private_data, written
from salescope.llm.quality import judge_texts
from salescope.llm.simhash import near_duplicates
from salescope.llm.token_files import token_digests, write_token_files
from salescope.llm.whitening import whiten
from salescope.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, learning from four in five of the labelled ones."""
    docs = documents(spark, tables_dir)
    learned = learn_languages(docs.where(~held_out("doc_id")), "doc_id", "text", "lang")
    return identify_languages(docs, learned).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "rejected")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find documents with identical texts and the one of each group that stays."""
    return exact_duplicates(documents(spark, tables_dir))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose fingerprints are linked by at most three differing bits."""
    return near_duplicates(documents(spark, tables_dir))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide how many words of each document a mix of the sources takes."""
    taken = F.col("size") * F.size("shards")
    return mixture(documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and report what reading them back finds."""
    path = scratch_path(spark, "token-files")
    write_token_files(documents(spark, tables_dir), path, tokenizer_path("word_bpe_49k.json"))
    return token_digests(spark.read.parquet(path))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of 2,048 tokens as possible."""
    return pack_documents(
        documents(spark, tables_dir), tokenizer_path("byte_bpe_50k.json"), with_tokens=False).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document's text and tell which pass the quality rules."""
    return judge_texts(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")


def private_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in every document and where it stands."""
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return find_private_data(documents(spark, tables_dir)).select(
        "doc_id", *counts, F.sha2(written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back and list their captures by address and time.

    The table has no capture times, so every record carries the time of this run.
    """
    path = scratch_path(spark, "archives")
    captured_at = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_archives(read_table(spark, tables_dir, "pages"), path, captured_at)
    return capture_index(spark, path).select(
        F.col("record").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "url_key", "captured_at", "file", "offset", "length")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find which documents carry which license notice or text."""
    return find_licenses(documents(spark, tables_dir))


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each language's phrases of two and three words by how fixed they are."""
    return phrases(documents(spark, tables_dir))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten all embeddings along their four strongest components.

    A deviation beyond 64 bits, which takes millions of distinct vectors, is null.
    """
    return whiten(read_table(spark, tables_dir, "embeddings")).withColumn(
        "deviation", F.col("deviation").try_cast("long"))


def similar_text_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share at least 85 % of their three-word shingles."""
    return similar_texts(documents(spark, tables_dir))
