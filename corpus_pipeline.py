"""Clean a text corpus in stages and encode what is left.

Every stage takes the session, the documents that the stage before it kept and
the folder of the input tables, and returns a DataFrame. Documents keep their
columns through all stages but the last, which returns their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strata.llm import byte_bpe, decontamination, line_dedup, quality_rules, simhash
from strata.llm.storage import saved
from strata.sources.tables import read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the certified quality rules."""
    return quality_rules.accepted(docs, read_table(spark, sf_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of line runs."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    return decontamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left; the rank file comes from ``TOKENIZER_DIR``."""
    rows = byte_bpe.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    return rows.select("doc.doc_id", "ids")


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each reading what the one before it has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
