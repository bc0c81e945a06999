"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder): ``docs`` has the columns of
the documents table and ``folder`` holds the raw tables. All but the last return
the same columns. ``run`` writes each result to the shared work folder and reads
it back, so a lost executor repeats no more than the stage in progress.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starforge.llm import mixing, packing, rule_classifier, simhash, suffix_dedup
from starforge.llm.common import table
from starforge.session import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return rule_classifier.accepted_documents(docs, table(spark, folder, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.keep_first_of_groups(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur elsewhere out of the texts."""
    return suffix_dedup.drop_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and trim documents so that the sources reach their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
