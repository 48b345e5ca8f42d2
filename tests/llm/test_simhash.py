"""Tests that SimHash fingerprints and near-duplicate clusters match a brute-force reference."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest
import xxhash

from loanloom.llm.components import connected_components
from loanloom.llm.queries import simhash_groups
from loanloom.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    ascii_lower,
    brute_force_components,
    documents,
    id_order,
    make_numbered_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_data_dir,
    frame,
    get_physical_plan,
    collect_rows,
)


def simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cluster_fingerprints(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return brute_force_components(
        fingerprints,
        [
            pair
            for pair in pairs
            if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
        ],
    )


def brute_force_clusters(rows):
    fingerprints = [(row[0], simhash(row[1])) for row in rows]
    clusters = cluster_fingerprints([fingerprint for _, fingerprint in fingerprints], 3)
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                (
                    other_id
                    for other_id, other_fingerprint in fingerprints
                    if other_fingerprint in clusters[fingerprint]
                ),
                key=id_order,
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]


def test_groups_match_brute_force_on_edge_cases(spark):
    text = generate_text("original", 2_000)
    rows = (
        make_numbered_rows(
            [text, text.replace("k", "K"), f"{text} more", generate_text("other")]
        )
        + make_edge_case_rows()
    )
    groups_df = find_near_duplicate_groups(documents(spark, rows))
    formatted_df = groups_df.selectExpr(
        "doc_id", "format_string('%016x', fingerprint)", "component_id"
    )
    assert_same_rows(formatted_df, brute_force_clusters(rows))


def test_simhash_groups_on_test_tables(spark):
    rows = (
        connect_duckdb(get_data_dir("sf0.001"))
        .execute("select doc_id, text from documents")
        .fetchall()
    )
    assert_same_rows(
        simhash_groups(spark, get_data_dir("sf0.001")), brute_force_clusters(rows)
    )


@pytest.mark.parametrize(("distance", "block_rows"), [(3, 1024), (3, 16), (7, 64)])
def test_index_preserves_connectivity_without_emitting_all_pairs(
    spark, configure, distance, block_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    rng = random.Random(distance)

    def flip_bits(value, num_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    centres = [rng.getrandbits(64) for _ in range(150)]
    boundary_cases = [
        flip_bits(centre, distance + extra) for centre in centres for extra in (0, 1)
    ]
    dense_cluster = [
        flip_bits(centres[0], rng.randint(1, 9), range(8, 30)) for _ in range(250)
    ]
    fingerprints = {value - 2**63 for value in centres + boundary_cases + dense_cluster}

    edges = collect_rows(
        build_fingerprint_edges(
            frame(spark, zip(fingerprints), "node bigint"), distance, block_rows
        )
    )
    assert brute_force_components(fingerprints, edges) == cluster_fingerprints(
        fingerprints, distance
    )
    assert len(edges) < 250 * 249 / 10


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-500, 500), 120)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (5000, 5001),
        (5001, 5000),
    ]
    labels = dict(
        collect_rows(
            connected_components(
                frame(spark, edges, "node bigint, other bigint"), remainder_links=20
            )
        )
    )
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    assert {
        node: {other for other in labels if labels[other] == label}
        for node, label in labels.items()
    } == expected


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_numbered_rows([generate_text("copied")] * 200) + make_edge_case_rows()
    deduplicated_rows = collect_rows(drop_near_duplicates(documents(spark, rows)))
    assert sorted((row[0] for row in deduplicated_rows), key=id_order) == [
        None,
        None,
        0,
        903,
        904,
        905,
        906,
        907,
        908,
        908,
    ]
    assert set(deduplicated_rows) <= {row + CONFLICTING_COLUMNS for row in rows}


def test_skewed_duplicates_are_partially_aggregated_before_shuffle(spark):
    rows = [
        (1, generate_text("repeated"), lang, "web", 0)
        for lang in ("fr", "de", "en") * 300
    ] + make_numbered_rows([generate_text("single")])
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert "partial_min_by" in get_physical_plan(
        deduplicated_df
    ) and "Window" not in get_physical_plan(deduplicated_df)
    assert_same_rows(deduplicated_df.select("doc_id", "lang"), [(0, "en"), (1, "de")])
