"""Raw documents to packed training windows, in five stages.

Every stage is written as Parquet and read back before the next one starts,
so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.decontamination import benchmark_overlaps
from streamlens.llm.language_id import UNDETERMINED, language_of, train
from streamlens.llm.line_templates import drop_recurring_lines
from streamlens.llm.near_duplicates import near_duplicates
from streamlens.llm.packing import pack_documents
from streamlens.llm.staging import staged
from streamlens.sources.tables import read_table

# Bits per byte beyond which a text is in none of the learned languages; ordinary text takes 2 to 4.
MOST_BITS = 8.0
FOUND = "_found_language"


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: null texts, texts without letters, and
    texts whose code is far too long for any of the languages.

    The languages are learned from the documents that name theirs; where none
    does, every text with letters stays.
    """
    model = train(docs)
    if not model:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn(FOUND, language_of(model))
    return found.where((F.col(FOUND)["lang_pred"] != UNDETERMINED) & (F.col(FOUND)["bits"] <= MOST_BITS)).select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines of recurring templates out of the texts; every document stays."""
    return drop_recurring_lines(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    dropped = staged(near_duplicates(docs).where("not kept").select("doc_id"), "near-duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = benchmark_overlaps(docs, read_table(spark, folder, "benchmark"))
    leaked = staged(found.select("doc_id").distinct(), "benchmark-documents")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in windows of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, path, with_ids=True)


STAGES = [
    ("languages", keep_known_languages),
    ("boilerplate lines", drop_boilerplate_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_documents),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed windows."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
