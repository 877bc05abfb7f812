"""Cleaning of a text corpus in stages, from raw documents to piece ids.

Each stage takes ``(spark, docs, data_dir)`` and works on what the one before
has kept. ``run`` stores every stage's result, so a lost executor never
repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm import decontamination, jaccard_join, line_dedup, piece_tokenizer, quality
from weekcast.llm.tables import small, stored, table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the line classifier finds good."""
    field = quality.fit_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return quality.good_documents(docs, field)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines whose template recurs across unrelated documents."""
    cleaned = line_dedup.without_boilerplate(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return cleaned.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return jaccard_join.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.contaminated(docs, table(spark, data_dir, "benchmark"))
    return docs.join(small(found.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document, which decode to its text again."""
    return piece_tokenizer.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good),
    ("boilerplate lines", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark items", drop_contaminated),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
