"""From raw documents to training shards: clean, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes the output of the
previous stage. All but the last preserve the input columns. See ``loanloom.llm.documents`` for how null, empty and
duplicate rows are handled. An empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.decontamination import drop_contaminated
from loanloom.llm.documents import storage_order_columns
from loanloom.llm.mixing import mix_sources, assign_schedules_round_robin
from loanloom.llm.quality import clean_documents
from loanloom.llm.queries import (
    MIX_BUDGET,
    MIX_MAX_EPOCHS,
    MIX_SCHEDULES,
    SHARD_DIMENSIONS,
    SHARDS,
)
from loanloom.llm.sharding import assign_shards
from loanloom.llm.simhash import drop_near_duplicates
from loanloom.sources.tables import read_table
from loanloom.workspace import materialize


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty or fail the quality rules, and remove failing lines from the rest."""
    return clean_documents(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold ten consecutive words of a benchmark item, or the whole of a shorter one."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to meet the per-source targets. Rows are returned in training order."""
    schedules = assign_schedules_round_robin(docs, MIX_SCHEDULES)
    return mix_sources(
        docs,
        schedules,
        with_position=False,
        budget=MIX_BUDGET,
        max_epochs=MIX_MAX_EPOCHS,
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``size``, ``shard`` and ``slot`` columns. A document that was sampled twice gets two slots.

    Slots preserve the storage order of ``docs``, so every shard follows the curriculum from start to end.
    """
    return assign_shards(
        docs, SHARD_DIMENSIONS, shards=SHARDS, order=storage_order_columns(docs)
    )


STAGES = [
    ("quality_rules", clean),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
