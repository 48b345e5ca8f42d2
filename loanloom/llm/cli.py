"""CLI for the corpus operators. Each command reads Parquet or WARC files and writes to a new directory."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from loanloom.llm.decontamination import drop_contaminated
from loanloom.llm.html_text import extract_main_text
from loanloom.llm.language_model import (
    load_language_model,
    save_language_model,
    score_documents,
    train_language_model,
)
from loanloom.llm.line_dedup import deduplicate_lines
from loanloom.llm.mixing import mix_sources
from loanloom.llm.quality import QualityRules, clean_documents
from loanloom.llm.sharding import assign_shards, write_shards
from loanloom.llm.simhash import drop_near_duplicates
from loanloom.llm.token_files import write_tokens
from loanloom.llm.warc import (
    WarcReadResult,
    extract_archived_pages,
    read_warc,
    write_warc,
)
from loanloom.sources.sinks import require_new, write_all, write_parquet
from loanloom.workspace import materialize

_PATH_HELP = {
    "documents": "Parquet table with doc_id and text",
    "model": "folder that the train command wrote",
    "benchmark": "Parquet table with item_id and text",
    "schedules": "Parquet table with each source and its weights over the course of training",
    "pages": "Parquet table with page_id, url and html",
    "archives": "folder of WARC files, plain or gzipped",
    "tokenizer": "local JSON file of the tokenizers library",
    "output": "folder for the results, which must not exist",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. The master and all other settings come from ``spark-submit`` or Spark's defaults."""
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"loanloom {args.command}").getOrCreate()
    try:
        require_new(spark, args.output)
    except FileExistsError as exc:
        parser.error(str(exc))
    args.job(spark, args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="loanloom.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add(
        name: str, job: Callable[[SparkSession, argparse.Namespace], None], *paths: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for path in (*paths, "output"):
            subparser.add_argument(path, help=_PATH_HELP[path])
        return subparser

    add("archive", _archive, "pages")
    add("salvage", _salvage, "archives")
    add("extract", _extract, "pages")
    add("clean", _clean, "documents").add_argument(
        "--min-words", type=int, default=QualityRules.min_words
    )
    add("dedup", _dedup, "documents").add_argument(
        "--max-distance", type=int, default=3, help="in bits"
    )
    dedup_lines = add("dedup-lines", _dedup_lines, "documents")
    dedup_lines.add_argument(
        "--max-edits", type=int, default=2, help="allowed at any length"
    )
    dedup_lines.add_argument(
        "--edit-percent",
        type=int,
        default=5,
        help="of the shorter line, if that allows more",
    )
    add("decontaminate", _decontaminate, "documents", "benchmark").add_argument(
        "--window-words", type=int, default=10
    )
    add("train", _train, "documents")
    add("score", _score, "documents", "model")
    add("tokenize", _tokenize, "documents", "tokenizer").add_argument(
        "--end-id", type=int, required=True
    )

    mix = add("mix", _mix, "documents", "schedules")
    mix.add_argument(
        "--budget",
        type=float,
        default=1.0,
        help="the words to take, as a multiple of the corpus",
    )
    mix.add_argument(
        "--max-epochs",
        type=float,
        default=2.0,
        help="the most that a source is repeated",
    )

    shard = add("shard", _shard, "documents")
    shard.add_argument(
        "--dimensions",
        nargs="+",
        required=True,
        metavar="COLUMN",
        help="the metadata to cut along",
    )
    shard.add_argument("--target-bytes", type=int, default=2**30)
    shard.add_argument(
        "--order",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="what slots follow, such as position",
    )
    return parser


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write pages as WARC archives, with revisit records for copies."""
    write_warc(spark.read.parquet(args.pages), args.output)


def _salvage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recover the pages of WARC archives, and log the damaged byte ranges in a quarantine."""
    result = WarcReadResult(materialize(read_warc(spark, args.archives).entries))
    write_all(
        {
            "pages": extract_archived_pages(result.records),
            "quarantine": result.quarantine,
        },
        args.output,
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn pages into documents of their main text."""
    extracted = extract_main_text(spark.read.parquet(args.pages))
    write_parquet(extracted.selectExpr("page_id as doc_id", "text", "url"), args.output)


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove navigation, boilerplate and unpunctuated lines, and the documents that lose too much."""
    write_parquet(
        clean_documents(
            spark.read.parquet(args.documents), QualityRules(args.min_words)
        ),
        args.output,
    )


def _dedup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one document of each group of exact or near copies."""
    write_parquet(
        drop_near_duplicates(
            spark.read.parquet(args.documents), max_distance=args.max_distance
        ),
        args.output,
    )


def _dedup_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove the lines that came earlier in the corpus, exactly or within a few edits."""
    docs = spark.read.parquet(args.documents)
    write_parquet(
        deduplicate_lines(docs, args.max_edits, edit_percent=args.edit_percent),
        args.output,
    )


def _decontaminate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop the documents that hold a passage of a benchmark."""
    tables = map(spark.read.parquet, (args.documents, args.benchmark))
    write_parquet(
        drop_contaminated(*tables, window_words=args.window_words), args.output
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a language model on documents, and store it for scoring."""
    save_language_model(
        train_language_model(spark.read.parquet(args.documents)), args.output
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give the perplexity of each document under a stored language model."""
    model = load_language_model(spark, args.model)
    write_parquet(
        score_documents(spark.read.parquet(args.documents), model), args.output
    )


def _tokenize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write documents as files of compressed token ids."""
    write_tokens(
        spark.read.parquet(args.documents), args.output, args.tokenizer, args.end_id
    )


def _mix(spark: SparkSession, args: argparse.Namespace) -> None:
    """Draw documents to meet their sources' weights, and sort them into training order."""
    tables = map(spark.read.parquet, (args.documents, args.schedules))
    write_parquet(
        mix_sources(*tables, budget=args.budget, max_epochs=args.max_epochs),
        args.output,
    )


def _shard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write documents as shards of equal bytes and similar metadata."""
    docs = spark.read.parquet(args.documents)
    write_shards(
        assign_shards(docs, args.dimensions, args.target_bytes, order=args.order),
        args.output,
    )
