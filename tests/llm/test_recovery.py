"""Test that shuffle output is recomputed after executor loss and produces the same rows."""

import pytest

from cabinpulse.llm import queries
from tests.helpers import sort_rows, session_settings


def count_available_map_outputs(tracker):
    statuses = tracker.shuffleStatuses().values().toIndexedSeq()
    return sum(
        statuses.apply(i).numAvailableMapOutputs() for i in range(statuses.size())
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix_schedule,
        queries.nearest_vectors,
        queries.quality_report,
        queries.simhash_groups,
        queries.warc_round_trip,
    ],
)
def test_results_are_unchanged_after_losing_all_shuffle_output(spark, small_dir, query):
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = query(spark, small_dir)
        expected = sort_rows(result_df.collect())
        # This id belongs to the only executor in local mode. Collecting again reuses the same physical plan.
        tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
        assert count_available_map_outputs(tracker) == 0
        assert sort_rows(result_df.collect()) == expected != []
        assert count_available_map_outputs(tracker) > 0
