import random
import re
from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest
from pyspark.sql.functions import lit

from cabinpulse.llm import queries
from cabinpulse.llm.mixing import (
    Targets,
    mix_sources,
    schedule_period,
    schedule_sources,
    tempered_targets,
)
from tests.helpers import final_plan, make_df, read_rows
from tests.llm.samples import collect_sorted_by


def corpus(spark, source_sizes):
    return make_df(
        spark,
        list(enumerate(Counter(source_sizes).elements())),
        "doc_id long, source string",
    )


def earliest_deadline_first(weights):
    shares = [Fraction(weight, sum(weights)) for weight in weights]
    slot_counts = Counter()
    for slot in range(sum(weights)):
        eligible_lanes = [
            lane
            for lane, share in enumerate(shares)
            if share and floor(slot_counts[lane] / share) <= slot
        ]
        lane = min(
            eligible_lanes,
            key=lambda lane: ceil((slot_counts[lane] + 1) / shares[lane]),
        )
        slot_counts[lane] += 1
        yield lane


def max_deviation(schedule, weights):
    slot_counts, max_error = Counter(), 0
    for num_slots, lane in enumerate(schedule, 1):
        slot_counts[lane] += 1
        max_error = max(
            max_error,
            *(
                abs(slot_counts[key] - num_slots * weights[key] / sum(weights.values()))
                for key in weights
            ),
        )
    return max_error


@pytest.mark.parametrize(
    "weights", [[1], [5, 3, 2], [20, *[1] * 12], [7, 0, 31, 2, 2, 59]]
)
def test_period_matches_earliest_deadline_first_with_deviation_under_one_block(
    spark, weights
):
    lanes = [
        row["lane"]
        for row in collect_sorted_by(schedule_period(spark, weights), "place")
    ]
    assert lanes == list(earliest_deadline_first(weights))
    assert max_deviation(lanes, dict(enumerate(weights))) < 1


def test_every_document_is_scheduled_between_release_and_deadline(spark, medium_dir):
    schedule_df = queries.source_mix_schedule(spark, medium_dir)
    rows = collect_sorted_by(schedule_df)
    assert [row["doc_id"] for row in rows] == sorted(
        row["doc_id"] for row in read_rows(medium_dir, "documents")
    )
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)
    assert len({row["slot"] for row in rows}) == len(
        {(row["source"], row["block"]) for row in rows}
    )
    plan = final_plan(schedule_df)
    assert not re.search("Python|Arrow|Pandas|SinglePartition", plan)


def test_mix_follows_weights_until_source_is_exhausted_regardless_of_partitioning(
    spark,
):
    docs = corpus(spark, {"hot": 600, "b": 90, None: 30, "c": 30}).withColumns(
        {"slot": lit(1), "row": lit(2)}
    )
    targets = Targets({"hot": 5, "b": 3, "absent": 9}, others=2)
    mixed = mix_sources(docs, targets, block_size=3).collect()
    assert mixed == mix_sources(docs.repartition(5), targets, block_size=3).collect()
    assert {row[2:] for row in mixed} == {(1, 2)}
    lanes = [row.source if row.source in targets.weights else "others" for row in mixed]
    assert max_deviation(lanes[::3], {"hot": 5, "b": 3, "others": 2}) < 1
    assert Counter(lanes) == {"hot": 153, "b": 90, "others": 60}
    assert len(set(mixed)) == len(mixed)


def test_offsets_accumulate_row_sizes_and_unweighted_sources_have_no_slot(spark):
    rows = [
        (1, "a", 25),
        (1, "a", 25),
        (None, "a", None),
        (4, "a", 0),
        (5, "a", 7),
        (6, "z", 9),
    ]
    docs = make_df(spark, rows, "doc_id long, source string, tokens int").withColumn(
        "weight", lit("stale")
    )
    scheduled = collect_sorted_by(
        schedule_sources(docs, Targets({"a": 1}), block_size=10, size="tokens"),
        "source_offset",
    )
    offset = 0
    for row in scheduled:
        if row["source"] == "z":
            assert (row["weight"], row["slot"], row["in_mix"]) == (0, None, False)
        else:
            assert (row["source_offset"], row["slot"], row["in_mix"]) == (
                offset,
                offset // 10,
                True,
            )
            offset += row["tokens"] or 1
    assert len(scheduled) == len(rows)


def test_tempered_targets_downsample_large_source_and_preserve_small_sources(spark):
    sizes = {"hot": 900, "b": 100, "c": 64, "tiny": 1, None: 1}
    assert dict(tempered_targets(corpus(spark, sizes)).table.collect()) == {
        **sizes,
        "hot": 640,
    }


@pytest.mark.parametrize(
    "small", [[10 + n // 10 for n in range(300)], [20] * 500, [1, 2, 3] * 1000]
)
def test_mix_fills_every_quota_with_many_sources(spark, small):
    sizes = {
        "hot": sum(small) // 2,
        None: 1,
        **{f"s{index}": size for index, size in enumerate(small)},
    }
    docs = corpus(spark, sizes)
    scale = sum(sizes.values()) / sum(size**0.5 for size in sizes.values())
    source_counts = Counter(
        row.source for row in mix_sources(docs, tempered_targets(docs)).collect()
    )
    assert source_counts == {
        name: min(size, 4 * ceil(round(size**0.5 * scale) / 4))
        for name, size in sizes.items()
    }


def test_chunked_schedule_of_long_period_matches_single_pass(spark):
    weights = [7001, 1, 2, 3, *random.Random(0).sample(range(4, 900), 8)]
    member_counts = [1, 3, 2, *[1] * 8, 2]
    sources = [
        (lane, member)
        for lane, count in enumerate(member_counts)
        for member in range(count)
    ]
    rows = collect_sorted_by(schedule_period(spark, weights, member_counts), "place")
    expected = earliest_deadline_first([weights[lane] for lane, _ in sources])
    assert [(row["lane"], row["member"]) for row in rows] == [
        sources[index] for index in expected
    ]


@pytest.mark.parametrize("factor", [10**6, 10**17])
def test_mix_is_invariant_to_weight_scaling(spark, factor):
    docs = corpus(spark, {"a": 200, "b": 90})
    baseline, scaled = (
        mix_sources(docs, Targets({"a": 3 * scale, "b": 2 * scale})).collect()
        for scale in (1, factor)
    )
    assert baseline == scaled != []


def test_empty_input_returns_empty_output(spark):
    assert (
        mix_sources(corpus(spark, {}), tempered_targets(corpus(spark, {}))).collect()
        == []
    )


@pytest.mark.parametrize(
    "weights", [{}, {"a": -1, "b": 2}, {"a": 0.5}, {"a": 0}, {"a": 1 << 63}]
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        Targets(weights)


def test_rounds_fractional_shares_to_integer_weights():
    assert Targets.from_shares({"web": 0.57, "books": 0.29}, others=0.14) == Targets(
        {"web": 570, "books": 290}, 140
    )
    assert Targets.from_shares(
        {"c": 1, "b": 1, "a": 1, "z": 0}, resolution=10
    ).lanes == [4, 3, 3, 0, 0]


@pytest.mark.parametrize(
    "shares", [{}, {"a": -1, "b": 2}, {"a": float("nan")}, {"a": 1, "b": 1e-6}]
)
def test_rejects_invalid_shares(shares):
    with pytest.raises(ValueError, match="shares"):
        Targets.from_shares(shares)
