"""Near-duplicate detection using SimHash fingerprints and the pigeonring principle (Qin and Xiao, 2018).

A fingerprint's bits are arranged in a ring of m segments. If two fingerprints differ in at most d bits, there is a
starting segment from which every chain of k consecutive segments differs in at most k * d / m bits. The first few
thresholds are below one, so those segments must be equal and serve as a bucket key. Within a bucket, the longer chains
prune candidate pairs, and the full Hamming distance is computed only for the remaining pairs.

Fingerprints are deduplicated first. Members of an oversized bucket differ only outside its key, so the bucket is split
recursively on a ring of the remaining bits until all buckets are small. Splitting never loses a matching pair.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    from_json,
    inline,
    isnull,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from cabinpulse.llm.batches import with_computed_columns
from cabinpulse.llm.columns import sanitize_text
from cabinpulse.llm.components import (
    EDGE_SCHEMA,
    ROWS_PER_TASK,
    connected_components,
    checkpoint_and_compact,
    to_star_edges,
)
from cabinpulse.ml.arrays import slice_by_size
from cabinpulse.operators.joins import look_up, salt_column, unique_column_name
from cabinpulse.operators.sizing import broadcast_if_small
from cabinpulse.session import materialize

_ALL_BITS = (1 << 64) - 1
_SEED = 42
# Chunk text at word boundaries to avoid holding all the words of a long text in memory.
_CHUNK_PATTERN = re.compile(rb"(?s).{1,262144}\S*")
_MEMBERS_PER_BATCH = 1 << 16


def _shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    words, has_shingles = [], False
    for chunk in _CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        if len(words) >= shingle_words:
            shingles = zip(
                *(islice(words, offset, None) for offset in range(shingle_words)),
                strict=False
            )
            yield np.fromiter(
                map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
            )
            words, has_shingles = words[len(words) - shingle_words + 1 :], True
    if words and not has_shingles:
        yield np.array([xxh64_intdigest(b" ".join(words), _SEED)], "<u8")


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    votes = np.zeros((len(texts), 64), np.int64)
    for row, text in enumerate(
        texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ):
        for hashes in _shingle_hashes(text, shingle_words):
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            votes[row] += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return np.packbits(votes > 0, bitorder="little").view("<i8")


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 3, text: str = "text"
) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint`, setting each bit that is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a shingle is counted. A
    text with fewer than `shingle_words` words forms a single shingle. Null texts and texts with no words hash to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return with_computed_columns(
        docs,
        sanitize_text(text),
        "fingerprint long",
        lambda texts: [_fingerprints(texts, shingle_words)],
    )


@dataclass(frozen=True)
class Chain:
    """A pigeonring chain: `equal` masks the bits that must match; `budgets` holds (mask, max distance) per prefix."""

    equal: int
    budgets: tuple[tuple[int, int], ...]


def ring_chains(free_mask: int, max_distance: int) -> list[Chain]:
    """Build chains for fingerprints differing only in `free_mask`. Pairs within `max_distance` satisfy at least one."""
    bits = [1 << i for i in range(64) if free_mask >> i & 1]
    n_segments = min(2 * max_distance + 1, len(bits))
    segments = [
        sum(bits[len(bits) * i // n_segments : len(bits) * (i + 1) // n_segments])
        for i in range(n_segments)
    ]
    chains = []
    for start in range(n_segments):
        prefixes = enumerate(accumulate(segments[start:] + segments[:start]), 1)
        budgets = [
            (mask, length * max_distance // n_segments) for length, mask in prefixes
        ]
        key_mask = (
            max(mask for mask, threshold in budgets if threshold == 0)
            | _ALL_BITS & ~free_mask
        )
        chains.append(
            Chain(
                key_mask,
                tuple(budget for budget in budgets if 0 < budget[1] < max_distance),
            )
        )
    return chains


def _to_signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _build_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> tuple[DataFrame, list[Chain]]:
    """Group distinct fingerprints into small buckets. Return (`chain` index, `members`) rows and the list of chains."""
    chains, leaf_entries = [Chain(0, ())], []
    pending = fingerprints.withColumn("chain", lit(0))
    parents = [0]
    while parents:
        rings = [[] for _ in chains]
        for parent in parents:
            for chain in ring_chains(_ALL_BITS & ~chains[parent].equal, max_distance):
                rings[parent].append(
                    {"chain": len(chains), "equal": _to_signed(chain.equal)}
                )
                chains.append(chain)
        ring = from_json(
            lit(json.dumps(rings)), "array<array<struct<chain:int,equal:long>>>"
        )[col("chain")]
        entries = pending.select("fingerprint", inline(ring)).withColumn(
            "key", expr("fingerprint & equal")
        )
        # A bucket with at most `max_distance` free bits is tiny and cannot be split further.
        sizes = (
            entries.filter(expr("bit_count(~equal)") > max_distance)
            .groupBy("chain", "key")
            .count()
        )
        oversized, count = checkpoint_and_compact(
            sizes.filter(col("count") > max_bucket).select("chain", "key")
        )
        parents = (
            sorted(oversized.agg(collect_set("chain")).first()[0]) if count else []
        )
        if parents:
            # If these two joins shuffle, oversized buckets become skewed keys, which adaptive query execution splits.
            oversized = broadcast_if_small(oversized)
            pending, _ = checkpoint_and_compact(
                entries.join(oversized, ["chain", "key"], "left_semi").drop(
                    "key", "equal"
                )
            )
            entries = entries.join(oversized, ["chain", "key"], "left_anti")
        leaf_entries.append(entries)
    buckets = reduce(DataFrame.unionByName, leaf_entries).groupBy("chain", "key")
    return (
        buckets.agg(collect_list("fingerprint").alias("members"))
        .filter("size(members) > 1")
        .drop("key"),
        chains,
    )


def _bucket_edges(
    buckets: pa.ListArray, chain: Chain, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each bucket, by increasing offset, and return the matches as star edges."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    indices = np.arange(len(members))
    left = []
    right = []
    for offset in range(1, sizes.max()):
        active_idx = indices = indices[indices + offset < bucket_ends[indices]]
        diff_bits = (members[active_idx] ^ members[active_idx + offset]).view(np.uint64)
        for mask, threshold in chain.budgets:
            viable = np.bitwise_count(diff_bits & np.uint64(mask)) <= threshold
            active_idx = active_idx[viable]
            diff_bits = diff_bits[viable]
        match_idx = active_idx[np.bitwise_count(diff_bits) <= max_distance]
        left.append(members[match_idx])
        right.append(members[match_idx + offset])
    return to_star_edges(np.concatenate(left), np.concatenate(right))


def fingerprint_roots(
    fingerprints: DataFrame,
    max_distance: int = 2,
    max_bucket: int = 1024,
    links_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Map each `fingerprint` to `root`, the smallest in its connected component, omitting the roots themselves.

    Two fingerprints share an edge if their Hamming distance is at most `max_distance`.
    `max_bucket` and `links_per_task` bound the work per task and do not affect the result.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    distinct, _ = checkpoint_and_compact(fingerprints.select("fingerprint").distinct())
    buckets, chains = _build_buckets(distinct, max_distance, max_bucket)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chain_ids = batch["chain"].to_numpy()
            for chain_id in np.unique(chain_ids):
                members = batch["members"].filter(chain_ids == chain_id)
                for rows in slice_by_size(
                    members.value_lengths().to_numpy(), _MEMBERS_PER_BATCH
                ):
                    yield _bucket_edges(members[rows], chains[chain_id], max_distance)

    return connected_components(
        buckets.mapInArrow(find_edges, EDGE_SCHEMA), links_per_task
    ).toDF("fingerprint", "root")


def _assign_groups(
    members: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Map (`member`, `text`) rows to (`member`, `fingerprint`, `root`), where `root` identifies the group."""
    fingerprints = materialize(with_fingerprints(members, shingle_words).drop("text"))
    with_roots = look_up(
        fingerprints,
        fingerprint_roots(fingerprints, max_distance),
        "fingerprint",
        spread_by="member",
    )
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Texts are connected if their fingerprints differ in at most `max_distance` bits. Null texts and texts with no words
    have fingerprint 0 and are matched like any other. Matching depends only on the text, and every input row produces
    an output row, including duplicate rows and ids. `component_id` ignores null ids, so it is null only if all ids in
    the group are null. No other columns are returned.
    """
    grouped = _assign_groups(
        docs.select(doc_id, text).toDF("member", "text"), shingle_words, max_distance
    )
    salted = grouped.withColumn("salt", salt_column(grouped, "member"))
    min_id = F.min(F.min("member")).over(Window.partitionBy("root"))
    labels = salted.groupBy("root", "salt").agg(min_id.alias("component_id"))
    return salted.join(labels, ["root", "salt"]).select(
        col("member").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` group, preserving all columns regardless of their names.

    The row with the smallest id is kept, with nulls last. Ties are broken by text hash, and arbitrarily among rows
    with the same id and text.
    """
    key_col = unique_column_name(docs, "_member")
    row_key = struct(
        isnull(doc_id).alias("no_id"),
        col(doc_id).alias("id"),
        xxhash64(text).alias("text"),
    )
    keyed = docs.withColumn(key_col, row_key)
    grouped = _assign_groups(
        keyed.select(key_col, text).toDF("member", "text"), shingle_words, max_distance
    )
    canonical_keys = (
        grouped.groupBy("root").agg(F.min("member").alias(key_col)).select(key_col)
    )
    # Duplicates are combined map-side before the texts' only shuffle, and the join reuses that partitioning.
    return (
        keyed.dropDuplicates([key_col])
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )
