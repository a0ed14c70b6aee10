"""Mix sources to target weights with Pfair scheduling (Baruah et al., 1996), using only DataFrame functions.

Each source's documents are shuffled and split into blocks, and the mix has one slot per block. Block k of a source
with weight w is released at slot floor(k / w) and due before slot ceil((k + 1) / w). Each slot is assigned to the
released block with the earliest deadline, so in the first t slots a source's block count differs from w * t by less
than one. Sorting by deadline alone is not enough: it lets a high-weight source run several blocks ahead.

With integer weights the schedule is periodic. The period is the sum of the weights and may span the entire mix. It is
split into segments that are computed in parallel, with the same result as a single sequential pass.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from operator import itemgetter, mul

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    from_json,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from cabinpulse.llm.columns import floor_div, let
from cabinpulse.operators.sizing import fits_broadcast_threshold, get_target_parallelism
from cabinpulse.session import materialize

_ADDED = ("weight", "source_offset", "block", "release", "deadline", "slot", "in_mix")


@dataclass(frozen=True)
class Targets:
    """Integer `weights` by source name. All unlisted sources, including null, share the `others` weight."""

    weights: Mapping[str, int]
    others: int = 0

    def __post_init__(self) -> None:
        lanes = self.lanes
        if (
            any(weight < 0 or weight != int(weight) for weight in lanes)
            or not 0 < sum(lanes) < 1 << 63
        ):
            raise ValueError(
                "weights must be whole numbers, none negative, that add up to a positive 64-bit integer"
            )

    @classmethod
    def from_shares(
        cls, shares: Mapping[str, float], others: float = 0.0, resolution: int = 1000
    ) -> "Targets":
        """Convert fractional shares, such as 0.7 and 0.3, to integer weights that sum to `resolution`.

        Uses the largest remainder method with ties broken by name, so each rounding error is less than one. A positive
        share that rounds to zero raises ValueError, since its source would be silently dropped from the mix.
        """
        names = sorted(shares)
        requested = [*(shares[name] for name in names), others]
        if min(requested) < 0 or not 0 < (total := sum(requested)) < math.inf:
            raise ValueError("shares must be finite, none negative and one positive")
        exact = [share / total * resolution for share in requested]
        weights = list(map(math.floor, exact))
        by_remainder = sorted(
            range(len(exact)), key=lambda lane: weights[lane] - exact[lane]
        )
        for lane in by_remainder[: resolution - sum(weights)]:
            weights[lane] += 1
        if any(
            share and not weight
            for share, weight in zip(requested, weights, strict=True)
        ):
            raise ValueError(
                f"some shares are too small for a resolution of {resolution}"
            )
        return cls(dict(zip(names, weights, strict=False)), weights[-1])

    @property
    def lanes(self) -> list[int]:
        """The weights in deadline tie-break order: sorted by source name, with `others` last."""
        return [*(self.weights[name] for name in sorted(self.weights)), self.others]

    def lane_of(self, source: Column) -> Column:
        names = lit(sorted(self.weights)).cast("array<string>")
        position = array_position(names, source.cast("string"))
        return when(position > 0, position - 1).otherwise(len(self.weights)).cast("int")

    def shares(self, spark: SparkSession, block_size: int) -> DataFrame:
        """Return each `lane` with its `share`, the number of blocks it receives per period."""
        weights = _longs([int(weight) for weight in self.lanes])
        return spark.range(1, numPartitions=1).select(
            posexplode(weights).alias("lane", "share")
        )


@dataclass(frozen=True)
class Quotas:
    """Per-source quotas: a `table` with a nullable source `name` and the `quota` of rows or units to sample."""

    table: DataFrame

    def lane_of(self, source: Column) -> Column:
        """Return a join key that sorts by source name, with the null source last."""
        return coalesce(concat(lit(":"), source.cast("string")), lit("null"))

    def shares(self, spark: SparkSession, block_size: int) -> DataFrame:
        """Return each `lane` with its `share`, the number of blocks needed to cover its quota."""
        num_blocks = floor_div(col("quota") + block_size - 1, block_size)
        return self.table.select(
            self.lane_of(col("name")).alias("lane"), num_blocks.alias("share")
        )


def _longs(values: Sequence[int]) -> Column:
    return from_json(lit(str(list(values))), "array<long>")


def _row_size(size: str | None) -> Column:
    return (
        lit(1).cast("long")
        if size is None
        else greatest(col(size).cast("long"), lit(1))
    )


def tempered_targets(
    docs: DataFrame,
    exponent: float = 0.5,
    source: str = "source",
    size: str | None = None,
) -> Quotas:
    """Compute quotas proportional to each source's size raised to `exponent`, capped at that source's size.

    Large sources are downsampled and small ones used in full. Each source gets its own quota, however many there are.
    """
    totals = materialize(
        docs.groupBy(col(source).cast("string").alias("name")).agg(
            F.sum(_row_size(size)).alias("has")
        )
    )
    tempered = F.pow("has", exponent)
    total, tempered_total = totals.agg(F.sum("has"), F.sum(tempered)).first()
    scale = total / tempered_total if total else 1.0
    target_size = greatest(F.round(tempered * scale).cast("long"), lit(1))
    return Quotas(totals.select("name", least("has", target_size).alias("quota")))


def _period_column(period: int, max_block: int) -> Column:
    """Return the period as a literal wide enough to multiply by block indices up to `max_block` without overflow."""
    return lit(period).cast(
        "long" if (max_block + 2) * period < 1 << 63 else "decimal(19,0)"
    )


def _release(block: Column, weight: Column, period: Column) -> Column:
    return floor_div(block * period, weight)


def _deadline(block: Column, weight: Column, period: Column) -> Column:
    return floor_div((block + 1) * period + weight - 1, weight)


def _advance_lanes(
    served: Sequence[int],
    upper_bounds: Sequence[int],
    stop: int,
    weights: Sequence[int],
    members: Sequence[int],
) -> list[int]:
    """Return each lane's block count at slot `stop`, given the `served` counts at the start of the segment.

    `upper_bounds` holds the counts reached if no blocks are pending when the segment starts. Pending blocks can take
    any slot in the segment, so they compete with the segment's other blocks and the earliest deadlines are served.
    """
    period = sum(map(mul, weights, members))
    turns = [stop * weight // period for weight in weights]
    counts = list(map(max, served, map(mul, turns, members)))
    free_slots = stop - sum(counts)
    pending_lanes = [
        lane for lane, count in enumerate(counts) if count < upper_bounds[lane]
    ]
    for lane in sorted(
        pending_lanes, key=lambda lane: -(-(turns[lane] + 1) * period // weights[lane])
    ):
        allocated = min(free_slots, upper_bounds[lane] - counts[lane])
        counts[lane] += allocated
        free_slots -= allocated
    return counts


def schedule_period(
    spark: SparkSession,
    weights: Sequence[int],
    members: Sequence[int] | None = None,
    max_slots: int | None = None,
) -> DataFrame:
    """Schedule one period earliest deadline first, returning each slot (`place`) with its `lane`, `share` and `turn`.

    A lane may represent several `members` of equal weight, served in `member` order within each turn. Only the first
    `max_slots` slots are returned. Each segment is simulated twice: first assuming no pending blocks at its start,
    which lets `_advance_lanes` derive every segment's actual initial state, and then from that state.
    """
    members = members or [1] * len(weights)
    period = sum(map(mul, weights, members))
    shares = _longs(weights)
    lane_sizes = _longs(members)
    num_slots = min(max_slots or period, period)
    period_col = _period_column(period, max(weights))
    # The square root keeps both the segment length and the number of segments small.
    segment_length = math.isqrt(num_slots)
    bounds = list(pairwise([*range(0, num_slots, segment_length), num_slots]))

    def build_lane_state(count: Column, lane: Column) -> Column:
        turn = floor_div(count, lane_sizes[lane])
        share = when(shares[lane] > 0, shares[lane])
        return struct(
            count.alias("served"),
            _release(turn, share, period_col).alias("release"),
            _deadline(turn, share, period_col).alias("due"),
        )

    def assign_slot(state: Column, slot: Column) -> Column:
        def update_state(selected: Column) -> Column:
            lane_states = transform(
                state.bids,
                lambda x, lane: when(
                    lane == selected, build_lane_state(x.served + 1, lane)
                ).otherwise(x),
            )
            return struct(
                lane_states.alias("bids"),
                concat(state.winners, array(selected)).alias("winners"),
            )

        released_deadlines = transform(
            state.bids, lambda x: when(x.release <= slot, x.due)
        )
        return let(
            let(
                released_deadlines, lambda arr: array_position(arr, array_min(arr)) - 1
            ),
            update_state,
        )

    def simulate_segments(states: Sequence[Sequence[int]]) -> DataFrame:
        starts, stops = zip(*bounds, strict=True)
        segments = spark.createDataFrame(
            pa.table({"start": starts, "stop": stops, "served": states})
        )
        initial = struct(
            transform("served", build_lane_state).alias("bids"),
            array().cast("array<long>").alias("winners"),
        )
        final_state = aggregate(
            sequence("start", col("stop") - 1), initial, assign_slot
        )
        return segments.repartition(spark.sparkContext.defaultParallelism).withColumn(
            "outcome", final_state
        )

    no_backlog_states = [
        [
            count * -(-start * weight // period)
            for weight, count in zip(weights, members, strict=True)
        ]
        for start, _ in bounds
    ]
    upper_bounds = dict(
        simulate_segments(no_backlog_states)
        .select("stop", "outcome.bids.served")
        .collect()
    )  # One row per segment.
    states = [[0] * len(weights)]
    for _, stop in bounds[:-1]:
        states.append(
            _advance_lanes(states[-1], upper_bounds[stop], stop, weights, members)
        )

    lane = col("lane").cast("int")
    assignments = simulate_segments(states).select(
        "start", "served", posexplode("outcome.winners").alias("step", "lane")
    )
    slots = assignments.select(
        "start", "step", lane, col("served")[lane].alias("before")
    )
    block_index = (
        col("before")
        + row_number().over(Window.partitionBy("start", "lane").orderBy("step"))
        - 1
    )
    return slots.select(
        (col("start") + col("step")).alias("place"),
        "lane",
        floor_div(block_index, lane_sizes[lane]).alias("turn"),
        (block_index % lane_sizes[lane]).alias("member"),
        shares[lane].alias("share"),
    )


def _build_schedule(
    docs: DataFrame,
    targets: Targets | Quotas,
    block_size: int,
    source: str,
    size: str | None,
    hash_cols: Sequence[Column | str],
) -> DataFrame:
    """Compute the columns that `schedule_sources` adds, with all input columns nested in the `row` struct."""
    if block_size < 1:
        raise ValueError("block_size must be at least 1")
    # Rows are ordered by hash, so the leading bits split each source into balanced ranges even under heavy skew.
    range_bits = (16 * get_target_parallelism(docs)).bit_length()
    hashed_rows = docs.select(
        struct("*").alias("row"),
        targets.lane_of(col(source)).alias("lane"),
        _row_size(size).alias("units"),
        xxhash64(*hash_cols).alias("draw"),
        F.hash(*hash_cols).alias("second_draw"),
    ).withColumn("range", shiftright("draw", 64 - range_bits))
    ranges = materialize(
        hashed_rows.groupBy("lane", "range").agg(F.sum("units").alias("total"))
    )

    block, share = col("block"), col("share")
    block_counts = ranges.groupBy("lane").agg(
        floor_div(F.sum("total") + block_size - 1, block_size).alias("blocks")
    )
    weighted = block_counts.join(
        targets.shares(docs.sparkSession, block_size).filter(share > 0), "lane"
    )
    lanes = materialize(
        weighted.withColumn(
            "member", row_number().over(Window.partitionBy("share").orderBy("lane")) - 1
        )
    )
    # Sources of equal weight are scheduled together, and n slots allow fewer than sqrt(2 n) distinct weights.
    weight_groups = (
        lanes.groupBy("share")
        .agg(F.min("lane"), F.count("*"), F.max("blocks"))
        .collect()
    )
    weight_groups.sort(key=itemgetter(1))
    # If no weighted source has any rows, an empty placeholder lane takes all slots and the mix is empty.
    weights, _, members, max_blocks = zip(
        *(weight_groups or [(1, None, 1, 1)]), strict=True
    )
    period = sum(map(mul, weights, members))
    period_col = _period_column(period, max(max_blocks))
    last_deadline = max(
        -(-blocks * period // weight)
        for blocks, weight in zip(max_blocks, weights, strict=True)
    )
    schedule = materialize(
        schedule_period(docs.sparkSession, weights, members, last_deadline).drop("lane")
    )
    schedule = (
        broadcast(schedule)
        if fits_broadcast_threshold(schedule)
        else schedule.hint("merge")
    )

    def with_slots(blocks: DataFrame) -> DataFrame:
        with_turn = blocks.withColumn("turn", coalesce(block % share, block))
        slot = floor_div(block, share) * period + col("place")
        return with_turn.join(schedule, ["share", "member", "turn"], "left").withColumn(
            "slot", slot
        )

    first_exhausted_slot = (
        with_slots(lanes.withColumnRenamed("blocks", "block"))
        .agg(F.min("slot"))
        .first()[0]
    )
    end_slot = min(
        first_exhausted_slot or last_deadline,
        period if isinstance(targets, Quotas) else last_deadline,
    )

    range_offset = F.sum("total").over(
        Window.partitionBy("lane").orderBy("range")
    ) - col("total")
    range_window = Window.partitionBy("lane", "range").orderBy("draw", "second_draw")
    offset_in_range = F.sum("units").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("units")
    range_starts = ranges.select(
        "lane", "range", range_offset.alias("earlier_ranges")
    ).join(lanes, "lane", "left")
    blocks = (
        hashed_rows.withColumn("earlier_rows", offset_in_range)
        .join(range_starts, ["lane", "range"])
        .withColumn("source_offset", col("earlier_ranges") + col("earlier_rows"))
        .withColumn("block", floor_div(col("source_offset"), block_size))
    )
    added_cols = {
        "weight": coalesce(share / period, lit(0.0)),
        "release": _release(block, share, period_col),
        "deadline": _deadline(block, share, period_col),
        "in_mix": coalesce(col("slot") < end_slot, lit(False)),
    }
    return with_slots(blocks).withColumns(added_cols).select("row", *_ADDED)


def schedule_sources(
    docs: DataFrame,
    targets: Targets | Quotas,
    block_size: int = 4,
    source: str = "source",
    size: str | None = None,
    shuffle_by: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add each row's `weight`, `source_offset`, `block`, `release`, `deadline`, `slot` and `in_mix`.

    Blocks and offsets are measured in rows, or in units of the `size` column, such as tokens. A row counts as at least
    one unit and belongs to the block in which it starts. Each source's rows are ordered by a hash of `shuffle_by` and
    `seed`. `in_mix` marks the slots before the first one whose source is exhausted, where the target weights hold.
    With `Quotas`, the mix ends once every source has met its quota, rounded up to a whole block.

    Empty sources are excluded from the weights. Rows from a zero-weight source have no slot and are not in the mix.
    Deadline ties are broken by source name, with sources of equal weight ranked right after the first of them. Rows
    with equal `shuffle_by` values, such as duplicates, are adjacent in arbitrary order. Existing columns with the same
    names as the added columns are overwritten.
    """
    scheduled = _build_schedule(
        docs, targets, block_size, source, size, [lit(seed), *shuffle_by]
    )
    passthrough_cols = [
        col("row")[name].alias(name) for name in docs.drop(*_ADDED).columns
    ]
    return scheduled.select(*passthrough_cols, *_ADDED)


def mix_sources(
    docs: DataFrame,
    targets: Targets | Quotas,
    block_size: int = 4,
    source: str = "source",
    size: str | None = None,
    shuffle_by: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Return the rows that `schedule_sources` marks `in_mix`, in schedule order, with all input columns unchanged."""
    scheduled = _build_schedule(
        docs, targets, block_size, source, size, [lit(seed), *shuffle_by]
    )
    return scheduled.filter("in_mix").orderBy("slot", "source_offset").select("row.*")
