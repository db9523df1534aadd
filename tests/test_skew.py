"""With default thresholds, a hot key holding a third of the rows is split across many tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barloom.operators.ranks import average_rank, rank_cross_sections
from barloom.operators.skew import find_large_groups
from barloom.operators.slices import with_lag
from tests.builders import settings
from tests.comparison import collect_sorted_rows

NUM_ROWS = 600_000


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame: every third id has key -1; the rest span 1,000 small keys."""
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.range(NUM_ROWS).withColumn("key", key)


def count_hot_key_rows_by_task(result_df, is_correct):
    """Return the (total, correct) hot-key row counts for each task that produced such rows."""
    hot_key_df = result_df.withColumn("task", F.spark_partition_id()).filter("key = -1")
    return collect_sorted_rows(
        hot_key_df.groupBy("task")
        .agg(F.count("*"), F.count_if(is_correct))
        .drop("task")
    )


def assert_balanced_and_correct(counts_by_task):
    assert sum(correct for _, correct in counts_by_task) == NUM_ROWS // 3
    assert max(total for total, _ in counts_by_task) < NUM_ROWS // 5


def test_hot_keys_are_detected_only_in_skewed_data(rows):
    assert collect_sorted_rows(find_large_groups(rows, ["key"]).rows) == [
        (-1, NUM_ROWS // 3)
    ]
    assert not find_large_groups(rows.withColumn("key", F.col("id") % 10), ["key"]).size


def test_hot_key_lag_is_balanced_and_correct(rows):
    lagged_df = with_lag(rows, ["key"], ["id"], "id", "previous")
    assert_balanced_and_correct(
        count_hot_key_rows_by_task(
            lagged_df, F.coalesce("previous", F.lit(-3)) == F.col("id") - 3
        )
    )


def test_hot_key_ranking_is_balanced_and_correct(rows):
    values_df = rows.withColumns({"symbol": F.col("id"), "x": F.col("id") / 8})
    ranked_df = rank_cross_sections(values_df, ["x"], average_rank, ["key"])
    assert_balanced_and_correct(
        count_hot_key_rows_by_task(ranked_df, F.col("x") == F.col("id") / 3 + 1)
    )
