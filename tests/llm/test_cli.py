"""End-to-end CLI tests, from synthetic pages through archives to token files."""

from __future__ import annotations

import os

import pytest

from loanloom.llm.cli import main
from loanloom.llm.queries import TOKENIZER_NAME
from loanloom.llm.token_files import read_tokens
from tests.llm.corpora import generate_text
from tests.support import frame, collect_rows


def test_commands_chain_end_to_end(spark, tmp_path):
    texts = [
        generate_text(0),
        generate_text(0),
        "Too short.",
        generate_text(3),
        f"{generate_text(4)}<p>{generate_text(0)}",
    ]
    pages = [
        (page_id, None, f"<nav>Home</nav><article><p>{text}</article>")
        for page_id, text in enumerate(texts)
    ]
    frame(spark, pages, "page_id bigint, url string, html string").write.parquet(
        f"{tmp_path}/pages"
    )
    frame(spark, [(1, generate_text(3))], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark"
    )

    def run_command(command, source, *args):
        main([command, f"{tmp_path}/{source}", *args, f"{tmp_path}/{command}"])

    run_command("archive", "pages")
    run_command("salvage", "archive")
    run_command("extract", "salvage/pages")
    run_command("clean", "extract")
    run_command("dedup", "clean")
    run_command("decontaminate", "dedup", f"{tmp_path}/benchmark")
    run_command("dedup-lines", "decontaminate")
    run_command(
        "tokenize",
        "dedup-lines",
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME),
        "--end-id=0",
    )

    deduplicated_df = spark.read.parquet(f"{tmp_path}/dedup-lines").select(
        "doc_id", "text"
    )
    assert dict(collect_rows(deduplicated_df)) == {
        0: generate_text(0),
        4: generate_text(4),
    }
    assert sorted(
        collect_rows(read_tokens(spark, f"{tmp_path}/tokenize").select("doc_id"))
    ) == [(0,), (4,)]
    with pytest.raises(SystemExit):
        run_command("clean", "extract")


def test_scores_with_saved_model_and_orders_shards_by_perplexity(spark, tmp_path):
    docs_path, model_path, scores_path, ranked_path, shards_path = (
        f"{tmp_path}/{name}" for name in "docs model scores ranked shards".split()
    )
    frame(
        spark,
        [(index, generate_text(index)) for index in range(9)],
        "doc_id bigint, text string",
    ).write.parquet(docs_path)
    main(["train", docs_path, model_path])
    main(["score", docs_path, model_path, scores_path])
    spark.read.parquet(docs_path).join(
        spark.read.parquet(scores_path), "doc_id"
    ).write.parquet(ranked_path)
    main(
        [
            "shard",
            ranked_path,
            shards_path,
            "--dimensions",
            "n_tokens",
            "--order",
            "perplexity",
        ]
    )

    slots = collect_rows(
        spark.read.parquet(shards_path).orderBy("perplexity").select("slot")
    )
    assert slots == [(slot,) for slot in range(9)]
