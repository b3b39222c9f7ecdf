"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  All but
the last return the columns of ``documents``; ``folder`` holds the tables that
a stage needs besides its documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridpanel.llm.common import read_table, stored
from gridpanel.llm.decontamination import drop_contaminated
from gridpanel.llm.line_dedup import remove_repeated_lines
from gridpanel.llm.near_duplicates import keep_one_of_each_class
from gridpanel.llm.packing import pack_documents
from gridpanel.llm.quality_rules import keep_good_documents


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document already has."""
    return remove_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return keep_one_of_each_class(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``; each result is stored before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
