"""Predefined reports, each applying one operator with production settings to a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.sql import literal
from loanloom.llm.decontamination import find_contamination
from loanloom.llm.documents import TEXT
from loanloom.llm.html_text import extract_main_text
from loanloom.llm.language_model import score_documents, train_language_model
from loanloom.llm.line_dedup import deduplicate_lines
from loanloom.llm.mixing import plan_curriculum, assign_schedules_round_robin
from loanloom.llm.quality import assess_quality
from loanloom.llm.sharding import assign_shards
from loanloom.llm.simhash import find_near_duplicate_groups
from loanloom.llm.token_files import read_tokens, write_tokens
from loanloom.llm.warc import read_warc, write_warc
from loanloom.sources.tables import read_table
from loanloom.workspace import create_scratch_folder

SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
# Mean weights of 3, 1 and 2: the first schedule ramps down, the second ramps up, and the third peaks halfway.
MIX_SCHEDULES = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (1.5, 2.5, 1.5))
MIX_BUDGET = 1.5
MIX_MAX_EPOCHS = 2.0
TOKENIZER_NAME = "byte_bpe_50k.json"

_HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 7 <=> 2"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words lie in ten-word windows of benchmark items, and of which items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(item_ids, ','), 256) as items_sha256",
        "n_hit > 0 as contaminated",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without lines that duplicate an earlier corpus line, exactly or within 5% edit distance."""
    deduplicated = deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id", "text", "bigint(size(removed_lines)) as n_removed", "removed_lines"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards of similar byte size, partitioned by language, source and length."""
    return assign_shards(
        read_table(spark, data_dir, "documents"), SHARD_DIMENSIONS, shards=SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        f"crc32({TEXT}) as text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum.

    The tokenizer is loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
    """
    output_dir = f"{create_scratch_folder(spark, 'tokens')}/files"
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    write_tokens(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_path, end_id=0
    )
    return read_tokens(spark, output_dir).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 as n_tokens",
        "crc32(ids) as ids_crc32",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on six sevenths of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(f"not ({_HOLDOUT_PREDICATE})"))
    return score_documents(docs, model).selectExpr(
        "doc_id",
        f"{_HOLDOUT_PREDICATE} as held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L as train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with revisit records for duplicates, and report each record the reader recovers."""
    output_dir = f"{create_scratch_folder(spark, 'warc')}/files"
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    content_length = (
        f"bigint(regexp_extract(http_header, {literal(r'Content-Length: ([0-9]+)')}))"
    )
    return read_warc(spark, output_dir).records.selectExpr(
        "bigint(fields['page-id']) as page_id",
        f"if(record_type = 'revisit', {content_length}, octet_length(payload)) as payload_bytes",
        "payload_digest",
        "record_type",
        "bigint(fields['refers-to-page-id']) as refers_to",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, its failing line count per rule, and whether it passes the filter."""
    return assess_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text", "clean_text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) as n_chars"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and the smallest id in its connected component.

    Documents are linked when the Hamming distance between their fingerprints is at most 3.
    """
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') as fingerprint",
        "component_id",
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and first and last training positions, ordered by first position."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_curriculum(
        docs,
        assign_schedules_round_robin(docs, MIX_SCHEDULES),
        MIX_BUDGET,
        MIX_MAX_EPOCHS,
    )
    report = plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "array_min(positions) as first_position",
        "array_max(positions) as last_position",
    )
    return report.orderBy("first_position", "doc_id")
