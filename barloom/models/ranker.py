"""Ranking model that predicts the rank of the next session's return from ranked factors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.conventions import Period
from barloom.functions.factors import FACTOR_NAMES
from barloom.models.boosting import Boosting, TreeModel, fit_trees, forest_skills
from barloom.operators.columns import union_sources
from barloom.operators.datasets import drop_unlabeled, build_rank_features, segment
from barloom.operators.panel import Panel
from barloom.runtime.frames import create_small_dataframe
from barloom.runtime.scratch import materialize
from barloom.runtime.threads import run_concurrently

RANKER_PARAMS = Boosting(
    trees=1000, depth=8, leaves=210, rate=0.05, row_share=0.8789, factor_share=0.8879
)
# Stop boosting after this many consecutive trees with no improvement in validation error.
EARLY_STOPPING_ROUNDS = 50
# Walk-forward training has no validation set for early stopping, so use a fixed, lower tree count.
WALK_FORWARD_PARAMS = replace(RANKER_PARAMS, trees=100)
WALK_FORWARD_PERIOD = Period(date(2023, 1, 1), date(2025, 12, 31))

_LABEL = "label_rank"
# Leaf size multipliers for tuning. Next-session returns are mostly noise, so try larger leaves too.
_LEAF_SCALES = (16, 4, 1)
_TUNING_TREES = 20
_TUNING_TRAIN_FRACTION = 0.75


@dataclass(frozen=True)
class EarlyStoppedRanker:
    """All trees trained before boosting stopped, with the validation error after each tree."""

    grown: TreeModel
    valid_errors: Sequence[float]

    @property
    def best(self) -> TreeModel:
        """The model at the lowest validation error, or the full model if it was not validated."""
        if not self.valid_errors:
            return self.grown
        return self.grown.first_trees(
            self.valid_errors.index(min(self.valid_errors)) + 1
        )


@dataclass(frozen=True)
class Fold:
    """A walk-forward fold: the scoring period and the start date of its training window."""

    scored: Period
    learn_from: date


def train_ranker(
    dataset: DataFrame,
    params: Boosting = RANKER_PARAMS,
    patience: int = EARLY_STOPPING_ROUNDS,
) -> EarlyStoppedRanker:
    """Fit the ranker on the train segment of a materialized ``ranker_dataset`` result.

    The validation segment is used only for early stopping. Each tree is fitted once, on the
    residuals of the preceding trees.
    """
    if patience < 1:
        raise ValueError(f"Patience must be at least one tree, not {patience}")
    train_df = segment(dataset, "train")
    valid_df = segment(dataset, "valid")
    if train_df.isEmpty() or valid_df.isEmpty():
        return EarlyStoppedRanker(_tune_and_fit(train_df, params), [])
    tuned_params = replace(tune_leaf_size(train_df, params), shrink_first=True)
    early_stop = partial(stopping_point, patience=patience)
    model = fit_trees(
        train_df,
        FACTOR_NAMES,
        _LABEL,
        tuned_params,
        False,
        valid=valid_df,
        stop=early_stop,
    )
    return EarlyStoppedRanker(model, list(model.valid_errors))


def tune_leaf_size(train_df: DataFrame, params: Boosting) -> Boosting:
    """Return ``params`` with the leaf size that scores best on the latest 25% of training rows.

    Candidates are fitted on the earlier rows. Ties are broken in favor of larger leaves.
    """
    day = F.unix_date("trade_date")
    cutoff_day = train_df.agg(F.percentile(day, _TUNING_TRAIN_FRACTION)).first()[0]
    if cutoff_day is None:
        return params
    fit_df = train_df.filter(day <= cutoff_day)
    holdout_df = train_df.filter(day > cutoff_day)
    leaf_counts = [max(params.leaves // scale, 3) for scale in _LEAF_SCALES]
    candidates = [
        replace(params, trees=_TUNING_TREES, leaves=count) for count in leaf_counts
    ]
    scores = forest_skills(fit_df, holdout_df, FACTOR_NAMES, _LABEL, candidates)
    return replace(params, leaves=leaf_counts[scores.index(max(scores))])


def stopping_point(errors: Sequence[float], patience: int) -> int | None:
    """Return the first tree count with no improvement in the last ``patience`` trees, or None."""
    best_index = 0
    for index, error in enumerate(errors):
        if error < errors[best_index]:
            best_index = index
        if index - best_index >= patience:
            return index + 1
    return None


def compute_error_curve(ranker: EarlyStoppedRanker, dataset: DataFrame) -> DataFrame:
    """Return train and validation MSE after each tree, with ``is_best`` on the best iteration."""
    train_df = segment(dataset, "train")
    valid_df = segment(dataset, "valid")
    errors = zip(ranker.grown.squared_errors(train_df), ranker.valid_errors)
    row_counts = (train_df.count(), valid_df.count())
    best_iteration = ranker.best.tree_count
    return create_small_dataframe(
        dataset.sparkSession,
        [
            (i, *row_counts, *mses, i == best_iteration)
            for i, mses in enumerate(errors, start=1)
        ],
        "tree_count int, train_rows bigint, valid_rows bigint, train_mse double, valid_mse double, "
        "is_best boolean",
    )


def build_rolling_folds(
    period: Period, months: int = 6, history_months: int = 36
) -> list[Fold]:
    """Split a period into folds of ``months`` months. It must start on the first of a month."""
    if period.start.day != 1 or months < 1:
        raise ValueError("Folds are whole months, starting on the first of a month")
    folds, start = [], period.start
    while start <= period.end:
        next_start = _add_months(start, months)
        end = min(next_start - timedelta(days=1), period.end)
        folds.append(Fold(Period(start, end), _add_months(start, -history_months)))
        start = next_start
    return folds


def score_walk_forward(
    panel: Panel, folds: Sequence[Fold], params: Boosting = WALK_FORWARD_PARAMS
) -> DataFrame:
    """Score each fold with its own model, trained only on data available before the fold starts.

    The last session before a fold is excluded from training because its label would leak data
    from the fold.
    """
    span = Period(
        min(fold.learn_from for fold in folds), max(fold.scored.end for fold in folds)
    )
    features = materialize(panel.calendar.with_index(build_rank_features(panel, span)))

    def score_fold(fold: Fold) -> DataFrame:
        train_period = Period(fold.learn_from, fold.scored.start - timedelta(days=1))
        indices = panel.calendar.positions(train_period)[:-1]
        train_df = drop_unlabeled(
            features.filter(F.col("date_idx").between(indices.start, indices.stop - 1))
        )
        train_rows = F.lit(train_df.count()).cast("long")
        return (
            _tune_and_fit(train_df, params)
            .score(features.filter(fold.scored.covers()))
            .select(
                "symbol",
                "trade_date",
                F.lit(fold.scored.start).alias("fold_start"),
                train_rows.alias("train_rows"),
                F.when(train_rows > 0, F.col("score")).alias("score"),
            )
        )

    fold_jobs = [partial(score_fold, fold) for fold in folds]
    return union_sources(run_concurrently(features.sparkSession, fold_jobs))


def _tune_and_fit(train_df: DataFrame, params: Boosting) -> TreeModel:
    return fit_trees(
        train_df, FACTOR_NAMES, _LABEL, tune_leaf_size(train_df, params), False
    )


def _add_months(first_of_month: date, months: int) -> date:
    year, month = divmod(
        first_of_month.year * 12 + first_of_month.month - 1 + months, 12
    )
    return date(year, month + 1, 1)
