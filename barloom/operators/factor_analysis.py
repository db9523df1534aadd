"""Model-free factor analysis: predictive power, pairwise correlation and distribution drift."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.conventions import RISE_THRESHOLD
from barloom.functions import factors
from barloom.functions.numbers import round_to
from barloom.functions.statistics import correlation
from barloom.functions.times import calendar_year
from barloom.operators.evaluation import roc_auc
from barloom.operators.panel import Panel, with_factors
from barloom.operators.ranks import (
    RANK_DECIMALS,
    average_rank,
    cross_sections_fit_one_task,
    quintile,
    rank_cross_sections,
    estimate_ranking_partitions,
)

_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_SKETCH_ACCURACY = 4000


def sweep_window_sizes(panel: Panel, window_sizes: Sequence[int]) -> DataFrame:
    """Compute the five rolling factors for each ``window_size``, sorting the panel only once."""
    variants = [
        F.struct(
            F.lit(size).alias("window_size"),
            factors.turnover_ratio(size).alias("turnover_ratio"),
            factors.volume_shrink(size).alias("volume_ratio"),
            factors.momentum(size).alias("momentum"),
            factors.volatility(size).alias("volatility"),
            factors.up_day_ratio(size, divide_again=False).alias("up_share"),
        )
        for size in window_sizes
    ]
    with_variants = with_factors(
        panel, {"variants": F.array(*variants)}, max(window_sizes)
    )
    return with_variants.select(
        "symbol", panel.frequency.time_column, F.inline("variants")
    )


def compute_single_factor_auc(
    dataset: DataFrame, factor_names: Sequence[str]
) -> DataFrame:
    """Compute each factor's ROC AUC against ``label_class``, per ``segment``."""
    unpivoted = dataset.unpivot(
        ["segment", "label_class"], list(factor_names), "factor_name", "value"
    )
    rounded = unpivoted.withColumn("value", round_to("value", RANK_DECIMALS))
    return roc_auc(rounded, "value", "label_class", ["segment", "factor_name"])


def compute_daily_rank_correlation(
    df: DataFrame,
    factor_names: Sequence[str],
    width: int | None = None,
    num_dates: int | None = None,
) -> DataFrame:
    """Compute each factor's daily rank correlation with ``label``, where both are non-null."""
    if cross_sections_fit_one_task(df, width):
        # Ranking reuses this partitioning, so each row is shuffled once instead of once per factor.
        partition_args = (
            [estimate_ranking_partitions(df, 2 * len(factor_names) * width * num_dates)]
            if num_dates
            else []
        )
        df = df.repartition(*partition_args, "trade_date")
    group_cols = ["trade_date", "factor_name"]
    is_complete_pair = F.isnotnull("value") & F.isnotnull("label")
    pairs = df.unpivot(
        ["symbol", "trade_date", "label"], list(factor_names), "factor_name", "value"
    ).withColumns(
        {name: F.when(is_complete_pair, F.col(name)) for name in ("value", "label")}
    )
    ranked = rank_cross_sections(
        pairs, ["value", "label"], average_rank, group_cols, width
    )
    return ranked.groupBy(*group_cols).agg(
        F.count("value").alias("pair_count"),
        correlation("value", "label").alias("rank_ic"),
    )


def compute_quintile_returns(
    df: DataFrame,
    factor_names: Sequence[str],
    width: int | None = None,
    num_dates: int | None = None,
) -> DataFrame:
    """Compute the mean next-session return and hit rate for each factor's daily quintiles."""
    return (
        rank_cross_sections(df, factor_names, quintile, width=width, groups=num_dates)
        .unpivot(
            ["label", "label_max_ret"], list(factor_names), "factor_name", "quintile"
        )
        .filter(F.isnotnull("quintile"))
        .groupBy("factor_name", "quintile")
        .agg(
            F.count("*").alias("sample_rows"),
            F.count("label").alias("labelled_rows"),
            F.avg("label").alias("mean_return"),
            F.avg((F.col("label_max_ret") > RISE_THRESHOLD).cast("int")).alias(
                "hit_rate"
            ),
        )
    )


def compute_pairwise_correlations(
    df: DataFrame, factor_names: Sequence[str]
) -> DataFrame:
    """Correlate every pair of factors in a single pass, using the rows where both are non-null."""

    def summarize_pair(factor_a: str, factor_b: str) -> Column:
        is_complete_pair = F.isnotnull(factor_a) & F.isnotnull(factor_b)
        return F.struct(
            F.lit(factor_a).alias("factor_a"),
            F.lit(factor_b).alias("factor_b"),
            F.count_if(is_complete_pair).alias("pair_count"),
            correlation(
                *(F.when(is_complete_pair, F.col(n)) for n in (factor_a, factor_b))
            ).alias("correlation"),
        )

    summaries = F.array(
        *(summarize_pair(*pair) for pair in combinations(sorted(factor_names), 2))
    )
    return df.agg(summaries.alias("pairs")).select(F.inline("pairs"))


def estimate_yearly_quantiles(df: DataFrame, factor_names: Sequence[str]) -> DataFrame:
    """Compute approximate quantiles and the exact non-null count per factor and calendar year."""
    probabilities = F.lit(list(_QUANTILES.values()))
    summaries = [
        F.struct(
            F.count(name).alias("value_count"),
            F.percentile_approx(name, probabilities, _SKETCH_ACCURACY).alias(
                "quantiles"
            ),
        ).alias(name)
        for name in factor_names
    ]
    quantiles = F.col("summary.quantiles")
    return (
        df.groupBy(calendar_year())
        .agg(*summaries)
        .unpivot("calendar_year", list(factor_names), "factor_name", "summary")
        .select(
            "factor_name",
            "calendar_year",
            "summary.value_count",
            *(
                quantiles[position].alias(name)
                for position, name in enumerate(_QUANTILES)
            ),
        )
        .filter(F.col("value_count") > 0)
    )
