"""Research job: train a classifier on a panel to predict which stocks will rise next session."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from barloom.conventions import CLASSIFIER_CUTOFF, HISTORY_PERIOD, Period
from barloom.models.boosting import Boosting, TreeModel
from barloom.models.classifier import (
    CLASSIFIER,
    holdout_auc,
    top_picks,
    train_classifier,
)
from barloom.operators.datasets import compute_class_balance, classifier_dataset
from barloom.operators.panel import Panel
from barloom.operators.selection import get_latest_cross_section
from barloom.runtime.scratch import materialize
from barloom.sources.store import Store

log = logging.getLogger(__name__)

# A holdout ROC AUC above this threshold is treated as evidence of predictive power.
AUC_THRESHOLD = 0.6
_MODEL_AS_OF_KEY = "known_through"


@dataclass(frozen=True)
class ResearchResult:
    """A trained classifier with its dataset, holdout ROC AUC and as-of date."""

    model: TreeModel
    dataset: DataFrame
    test_auc: float | None
    known_through: date | None

    def picks(self, k: int = 10) -> DataFrame:
        """Return the ``k`` stocks most likely to rise, from all rows on the latest dataset date."""
        return top_picks(self.model, get_latest_cross_section(self.dataset), k)

    def save(self, target: Store) -> None:
        """Save the model and its as-of date for later scoring."""
        as_of_date = self.known_through.isoformat() if self.known_through else None
        with target.noting(_MODEL_AS_OF_KEY, as_of_date):
            self.model.save(target)


def run_research(
    panel: Panel,
    settings: Boosting = CLASSIFIER,
    period: Period = HISTORY_PERIOD,
    cutoff: date = CLASSIFIER_CUTOFF,
) -> ResearchResult:
    """Build the dataset, train the classifier, and log class balance, AUC and factor importance."""
    dataset = materialize(classifier_dataset(panel, period, cutoff))
    for split in compute_class_balance(dataset).collect():
        positive_pct = 100 * split.positive_share
        log.info(
            "Split %s has %d rows, %.2f%% positive",
            split.segment,
            split.sample_rows,
            positive_pct,
        )

    model = train_classifier(dataset, settings)
    auc = holdout_auc(model, dataset)
    if auc is None:
        log.warning("The hold-out AUC is undefined: the test split lacks a class")
    else:
        comparison = "above" if auc > AUC_THRESHOLD else "not above"
        log.info(
            "The hold-out AUC is %.4f, %s the bar of %.1f",
            auc,
            comparison,
            AUC_THRESHOLD,
        )
    importances = sorted(model.split_counts().items(), key=lambda item: -item[1])
    log.info(
        "Splits per factor: %s",
        ", ".join(f"{name} {count}" for name, count in importances),
    )
    return ResearchResult(model, dataset, auc, panel.calendar.last_time())


def get_model_as_of_date(model_store: Store) -> date | None:
    """Return the last session of the panel used to build the saved classifier."""
    as_of_date = model_store.notes.get(_MODEL_AS_OF_KEY)
    return date.fromisoformat(as_of_date) if as_of_date else None
