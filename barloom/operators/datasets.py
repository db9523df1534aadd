"""Build each model's dataset of factors and labels for a period and universe."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.conventions import (
    CLASSIFIER_CUTOFF,
    HISTORY_PERIOD,
    TEST_PERIOD,
    TRAIN_PERIOD,
    Period,
)
from barloom.functions.factors import (
    FACTOR_NAMES,
    MAX_LOOKBACK_SESSIONS,
    next_close_return,
    next_high_return,
    standard_factors,
    standard_labels,
    threshold_label,
)
from barloom.operators.columns import fill_missing
from barloom.operators.panel import Panel, with_factors
from barloom.operators.ranks import percentile, rank_cross_sections


@dataclass(frozen=True)
class Segments:
    """Train, validation and test periods for the ranking model.

    The validation period defaults to the test period, so early stopping sees test data and biases
    the test metrics optimistically. Pass an earlier ``valid`` period for an unbiased test.
    """

    train: Period = TRAIN_PERIOD
    valid: Period = TEST_PERIOD
    test: Period = TEST_PERIOD

    def by_name(self) -> dict[str, Period]:
        return {"train": self.train, "valid": self.valid, "test": self.test}

    def span(self) -> Period:
        """Return the shortest period that covers all three segments."""
        periods = self.by_name().values()
        return Period(
            min(period.start for period in periods),
            max(period.end for period in periods),
        )


def factor_table(panel: Panel) -> DataFrame:
    """Compute the eight factors and both labels for every row of a daily panel."""
    return with_factors(
        panel, standard_factors() | standard_labels(), MAX_LOOKBACK_SESSIONS
    )


def load_dataset(
    panel: Panel,
    factors: Mapping[str, Column | str],
    period: Period,
    universe: DataFrame | None = None,
    reach: int | None = None,
) -> DataFrame:
    """Evaluate factors for a period, optionally filtered to the ``symbol`` values in ``universe``.

    Window functions still see rows outside the period. If ``reach`` is set, only that many
    sessions before and after the period are read.
    """
    panel_df = panel.values
    if universe is not None:
        panel_df = panel_df.join(
            universe.select("symbol").distinct(), "symbol", "left_semi"
        )
    if reach is not None:
        indices = panel.calendar.positions(period)
        panel_df = panel_df.filter(
            F.col("date_idx").between(indices.start - reach, indices.stop - 1 + reach)
        )
    return with_factors(replace(panel, values=panel_df), factors, reach).filter(
        period.covers()
    )


def drop_unlabeled(df: DataFrame, labels: Sequence[str] = ("label",)) -> DataFrame:
    """Drop rows with any missing label."""
    return df.dropna(subset=list(labels))


def split_by_date(df: DataFrame, cutoff: date = CLASSIFIER_CUTOFF) -> DataFrame:
    """Add a ``segment`` column: ``train`` before the cutoff and ``test`` on or after it."""
    segment = F.when(F.col("trade_date") < cutoff, "train").otherwise("test")
    return df.withColumn("segment", segment)


def assign_segments(df: DataFrame, periods: Mapping[str, Period]) -> DataFrame:
    """Emit each row once per ``segment`` whose period contains its date. Periods may overlap."""
    segment_names = [F.when(period.covers(), name) for name, period in periods.items()]
    return df.withColumn("segment", F.explode(F.array(*segment_names))).filter(
        F.isnotnull("segment")
    )


def segment(dataset: DataFrame, name: str) -> DataFrame:
    """Filter the dataset to the named segment."""
    return dataset.filter(F.col("segment") == name)


def classifier_dataset(
    panel: Panel,
    period: Period = HISTORY_PERIOD,
    cutoff: date = CLASSIFIER_CUTOFF,
    extra_fields: Sequence[str] = (),
) -> DataFrame:
    """Build zero-filled factors and a binary label for next-session gains, split by date.

    Rows with a missing label are kept as negatives so that the latest session can be scored.
    ``extra_fields`` lists panel fields to include as additional features.
    """
    extra_features = {name: F.col(name) for name in extra_fields}
    columns = (
        standard_factors() | extra_features | {"label_max_ret": next_high_return()}
    )
    df = fill_missing(
        load_dataset(panel, columns, period, reach=MAX_LOOKBACK_SESSIONS), columns
    )
    return split_by_date(df, cutoff).select(
        "symbol",
        "trade_date",
        "segment",
        *columns,
        threshold_label("label_max_ret").alias("label_class"),
    )


def compute_class_balance(df: DataFrame) -> DataFrame:
    """Count rows, positives and missing labels per ``segment``, based on ``label_max_ret``."""
    is_positive = threshold_label("label_max_ret")
    return df.groupBy("segment").agg(
        F.count("*").alias("sample_rows"),
        F.sum(is_positive).alias("positives"),
        F.count_if(F.isnull("label_max_ret")).alias("unknown_labels"),
        F.avg(is_positive).alias("positive_share"),
    )


def build_rank_features(panel: Panel, period: Period) -> DataFrame:
    """Build centered, zero-filled factor ranks, the next-session return and its ``label_rank``."""
    columns = standard_factors() | {"label": next_close_return()}
    df = load_dataset(panel, columns, period, reach=MAX_LOOKBACK_SESSIONS)
    ranked_df = rank_cross_sections(
        df.withColumn("label_rank", F.col("label")),
        [*FACTOR_NAMES, "label_rank"],
        width=panel.width,
        groups=len(panel.calendar.positions(period)),
    )
    return fill_missing(ranked_df, FACTOR_NAMES)


def ranker_dataset(panel: Panel, segments: Segments = Segments()) -> DataFrame:
    """Build rank features by segment, dropping unlabeled rows from all but the test segment."""
    is_test = F.col("segment") == "test"
    return (
        assign_segments(build_rank_features(panel, segments.span()), segments.by_name())
        .filter(is_test | F.isnotnull("label"))
        .select(
            "segment",
            "symbol",
            "trade_date",
            *FACTOR_NAMES,
            "label",
            F.when(~is_test, F.col("label_rank")).alias("label_rank"),
        )
    )


def build_universe_dataset(
    panel: Panel, universe: DataFrame, period: Period
) -> DataFrame:
    """Build a labeled dataset with each factor as a daily percentile rank within the universe."""
    columns = standard_factors() | {"label": next_close_return()}
    df = load_dataset(panel, columns, period, universe, MAX_LOOKBACK_SESSIONS)
    num_dates = len(panel.calendar.positions(period))
    ranked_df = rank_cross_sections(
        df, FACTOR_NAMES, percentile, width=panel.width, groups=num_dates
    )
    return drop_unlabeled(ranked_df)
