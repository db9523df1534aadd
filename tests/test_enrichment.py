from __future__ import annotations

from math import nan

import pytest
from pyspark.sql import functions as F

from barloom.conventions import SCORE_FIELDS
from barloom.operators.enrichment import enrich_bars, build_market_panel
from barloom.operators.skew import salted_left_join
from barloom.runtime.frames import create_small_dataframe
from tests.builders import make_bar, day, score, settings, table
from tests.comparison import assert_same_rows, collect_sorted_rows

SECTOR_STRATEGY = "sector_rotation_v1"


def make_inputs(spark, bars, scores=(), sentiments=()):
    news = [
        {"ts_code": "A", "trade_date": day(2), "score": value} for value in sentiments
    ]
    return (
        table(spark, "stock_daily", bars),
        table(spark, "stock_news_sentiment", news),
        table(spark, "stock_daily_alpha", scores),
    )


def test_duplicate_score_keys_fan_out_bar_rows(spark, either_size):
    scores = [score("A", 2, value, SECTOR_STRATEGY) for value in (0.7, 0.8, nan)] + [
        score("A", 2, 9, "x")
    ]
    tables = make_inputs(
        spark, [make_bar("A", 2), make_bar("a", 2)], scores, [0.2, 0.6, nan]
    )
    assert_same_rows(
        collect_sorted_rows(enrich_bars(*tables), "ts_code", "factor", *SCORE_FIELDS),
        [
            ("A", 1, 0.4, 0.7, 0),
            ("A", 1, 0.4, 0.8, 0),
            ("A", 1, 0.4, 0, 0),
            ("a", 1, 0, 0, 0),
        ],
    )


def test_panel_joins_first_score_on_raw_code_of_deduplicated_bar(spark):
    bars = [make_bar(" a", 2, 1), make_bar("A", 2, 2), make_bar("A", 3, 3)]
    scores = [
        score("A", 2, 5),
        score(" a", 2, 6),
        score("A", 3, None),
        score("A", 3, 7),
    ]
    enriched_df = build_market_panel(*make_inputs(spark, bars, scores, [0.5])).values
    assert collect_sorted_rows(
        enriched_df, "symbol", "close", "sentiment", "total_score"
    ) == [
        ("A", 1, 0, 6),
        ("A", 3, 0, 0),
    ]


@pytest.mark.parametrize("hot_side", [0, 1, 2])
def test_salted_join_matches_plain_join_and_spreads_hot_key_across_partitions(
    spark, as_if_large, hot_side
):
    def make_join_input(side_idx):
        hot_row_count = 60 if side_idx == hot_side else 2
        keys = ["hot"] * hot_row_count + ["cold", None] + [f"only {side_idx}"] * 5
        return create_small_dataframe(
            spark, enumerate(keys), f"id_{side_idx} int, k string"
        )

    left_df, second_df, third_df = map(make_join_input, range(3))
    lookup_df = create_small_dataframe(
        spark, [("hot", "name")], "k string, name string"
    )
    expected_df = (
        left_df.join(second_df, "k", "left")
        .join(third_df, "k", "left")
        .join(lookup_df, "k", "left")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        salted_df = salted_left_join(left_df, ["k"], [lookup_df], [second_df, third_df])
        assert collect_sorted_rows(
            salted_df, *expected_df.columns
        ) == collect_sorted_rows(expected_df)
        key_partitions = collect_sorted_rows(
            salted_df.select("k", F.spark_partition_id())
        )
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) > 4
    )
