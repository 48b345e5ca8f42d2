"""Tests for each corpus pipeline stage, using known test cases mixed with edge-case rows."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from loanloom.workspace import materialize
from tests.llm.corpora import (
    documents,
    make_numbered_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, frame, collect_rows

BENCHMARK_TEXT = generate_text("benchmark item", 20)


def write_benchmark(spark, data_dir):
    frame(spark, [(1, BENCHMARK_TEXT)], "item_id bigint, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )


def test_each_stage_produces_expected_rows(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    original = generate_text("original", 3_000)
    texts = [
        original,
        original,
        f"{original} End.",
        f"{generate_text(3)} {BENCHMARK_TEXT}",
        "spam " * 99,
        f"a | b | c\n{generate_text(5)}",
    ]
    docs_df = documents(spark, make_numbered_rows(texts) + make_edge_case_rows())
    outputs = []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        outputs.append(collect_rows(docs_df))

    cleaned, deduplicated, decontaminated, mixed, _ = (
        Counter(row[0] for row in rows) for rows in outputs
    )
    assert cleaned == Counter([0, 1, 2, 3, 5, 906, 907, 907, 908, 908, None])
    assert (5, generate_text(5), "en", "web", len(generate_text(5))) in [
        row[:5] for row in outputs[0]
    ]
    assert cleaned - deduplicated == Counter([1, 2, 907])
    assert deduplicated - decontaminated == Counter([3])
    assert (
        mixed.total() > decontaminated.total()
        and mixed <= decontaminated + decontaminated
    )
    assert_same_rows([row[:-3] for row in outputs[4]], outputs[3])
    assert len({row[-2:] for row in outputs[4]}) == mixed.total()


def test_shards_preserve_curriculum_order(spark, tmp_path):
    docs_df = documents(
        spark,
        [
            (index, generate_text(index, 9), "en", f"source {index % 3}", index)
            for index in range(600)
        ],
    )
    mixed_df = corpus_pipeline.mix(spark, docs_df, str(tmp_path))
    training_order = [row[0] for row in collect_rows(mixed_df)]
    sharded_df = corpus_pipeline.shard(spark, materialize(mixed_df), str(tmp_path))
    slots = sorted(collect_rows(sharded_df.select("shard", "slot", "doc_id")))
    shard_by_doc_id = {doc_id: shard for shard, _, doc_id in slots}
    assert [doc_id for _, _, doc_id in slots] == sorted(
        training_order, key=shard_by_doc_id.get
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns[-2:] == ["shard", "slot"] and collect_rows(result_df) == []
