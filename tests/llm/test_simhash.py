import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from cabinpulse.llm import queries, simhash
from cabinpulse.llm.components import connected_components
from tests.helpers import assert_rows, make_df, read_rows, session_settings
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_prose


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def group_by_hamming_distance(values, max_distance):
    unvisited, groups = set(values), []
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbours = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbours
            group += neighbours
        groups.append(group)
    return groups


def test_simhash_groups_match_pairwise_comparison(spark, medium_dir):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_rows(medium_dir, "documents")
    }
    expected = []
    for group in group_by_hamming_distance(fingerprints.values(), 2):
        member_ids = [
            doc_id for doc_id, value in fingerprints.items() if value in group
        ]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(member_ids))
            for doc_id in member_ids
        ]
    assert_rows(queries.simhash_groups(spark, medium_dir), expected)


def test_fingerprints_match_reference_for_edge_case_and_long_texts():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_prose(100_000),
        "a" + " " * 600_000 + "B",
        "x" * 300_000,
    ]
    actual = simhash._fingerprints(pa.array(texts), 3).view("<u8")
    assert actual.tolist() == list(map(fingerprint, texts))


@given(st.integers(0, 2**64 - 1), st.integers(0, 6), st.randoms())
def test_every_pair_within_hamming_distance_matches_a_ring_chain(
    free_mask, distance, rng
):
    bits = [
        1 << position for position in range(64) if (free_mask | 127) >> position & 1
    ]
    diff_mask = sum(rng.sample(bits, distance))
    assert any(
        not diff_mask & chain.equal
        and all(
            (diff_mask & mask).bit_count() <= max_bits
            for mask, max_bits in chain.budgets
        )
        for chain in simhash.ring_chains(sum(bits), distance)
    )


@pytest.mark.parametrize("distance, broadcast_bytes", [(2, -1), (3, 1 << 20)])
def test_oversized_buckets_are_split_without_losing_edges(
    spark, distance, broadcast_bytes
):
    rng = random.Random(distance)
    bit_positions = rng.sample(range(64), 22)
    values = [
        simhash._to_signed(
            sum(1 << position for position in rng.sample(bit_positions, 5))
        )
        for _ in range(400)
    ]
    fingerprints_df = make_df(spark, [(value,) for value in values], "fingerprint long")
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        roots_df = simhash.fingerprint_roots(
            fingerprints_df, distance, max_bucket=24, links_per_task=1000
        )
    assert_rows(
        roots_df,
        [
            (value, min(group))
            for group in group_by_hamming_distance(values, distance)
            for value in sorted(group)[1:]
        ],
    )


def test_long_path_across_tasks_forms_one_connected_component(spark):
    path = random.Random(0).sample(range(-60, 60), 120)
    edges_df = make_df(
        spark,
        [sorted(pair, reverse=True) for pair in zip(path, path[1:])],
        "node long, root long",
    )
    assert_rows(
        connected_components(edges_df, links_per_task=50),
        [(node, -60) for node in range(-59, 60)],
    )


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    long_text = generate_prose(3000)
    other_text = generate_prose(60, seed=1)
    deduplicated_rows = [(5, long_text), (7, other_text), (None, "x"), (8, " ")]
    rows = [
        (5, long_text),
        (None, long_text),
        (7, long_text.upper() + " end"),
        (9, None),
        *deduplicated_rows,
    ]
    docs_df = make_df(spark, rows, "doc_id long, text string").withColumns(
        {"_member": lit(1), "root": lit(2)}
    )
    groups_df = simhash.near_duplicate_groups(docs_df).drop("fingerprint")
    assert_rows(
        groups_df,
        [(5, 5), (5, 5), (None, 5), (7, 5), (7, 7), (None, None), (9, 8), (8, 8)],
    )
    assert_rows(
        simhash.drop_near_duplicates(docs_df),
        [(*row, 1, 2) for row in deduplicated_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []
