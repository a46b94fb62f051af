"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.llm.common import documents, stored
from salescope.llm.exact import drop_exact_duplicates
from salescope.llm.jobs import tokenizer_path
from salescope.llm.language import held_out, keep_identified, learn_languages
from salescope.llm.mixing import mix_documents
from salescope.llm.packing import pack_documents
from salescope.llm.simhash import drop_near_duplicates


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear."""
    learned = learn_languages(docs.where(~held_out("doc_id")), "doc_id", "text", "lang")
    return keep_identified(docs, learned)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return drop_exact_duplicates(docs)


def distinct_classes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each class of near copies."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of the sources takes them, shuffled."""
    return mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and their places in the training sequences."""
    # Workers still hold memory of the stages before, so they remember fewer words than they could.
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), memory_words=60_000)


STAGES = [
    ("language", identified),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_classes),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents; each is stored before the next reads it."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
