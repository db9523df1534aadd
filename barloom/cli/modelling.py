"""Commands that train models, publish picks, and run and report backtests."""

from __future__ import annotations

from argparse import Action, ArgumentParser, Namespace
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from barloom.cli.options import add_command, add_period, add_score_sources
from barloom.conventions import CLASSIFIER_CUTOFF, HISTORY_PERIOD
from barloom.functions.formatting import format_percent, format_ratio
from barloom.jobs.backtest import (
    REPORTS,
    publish_signal,
    build_ranking_signal,
    record_backtest,
)
from barloom.jobs.nightly import run_nightly
from barloom.jobs.reporting import NO_REPORT_MESSAGE, report_latest_run
from barloom.jobs.research import run_research
from barloom.models.boosting import Boosting
from barloom.models.classifier import CLASSIFIER, PICK_FACTORS
from barloom.models.ranker import (
    EARLY_STOPPING_ROUNDS,
    RANKER_PARAMS,
    WALK_FORWARD_PERIOD,
    WALK_FORWARD_PARAMS,
    build_rolling_folds,
    score_walk_forward,
)
from barloom.operators.datasets import Segments
from barloom.operators.performance import format_metrics
from barloom.operators.portfolio import TradingRules
from barloom.sources.panel_store import PanelStore
from barloom.sources.store import Store
from barloom.sources.tables import read_table
from barloom.sources.vendor import read_snapshots

_DEFAULT_HELP = "default: %(default)s"


def add_commands(subparsers: Action) -> None:
    parser = add_command(subparsers, "research", _research)
    _add_training_options(parser, CLASSIFIER)
    parser.add_argument("--models", help="a store to save the classifier in")
    parser.add_argument("--picks", type=int, default=10, help=_DEFAULT_HELP)
    parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        default=CLASSIFIER_CUTOFF,
        help=f"the first test date ({_DEFAULT_HELP})",
    )
    add_period(parser, "--period", HISTORY_PERIOD, "the dataset's dates")

    _add_backtest_options(add_command(subparsers, "backtest", _backtest))

    parser = add_command(subparsers, "walk-forward", _walk_forward)
    _add_training_options(parser, WALK_FORWARD_PARAMS)
    parser.add_argument(
        "--target", required=True, help="the store to publish the signal in"
    )
    parser.add_argument("--fold-months", type=int, default=6, help=_DEFAULT_HELP)
    parser.add_argument("--history-months", type=int, default=36, help=_DEFAULT_HELP)
    add_period(parser, "--period", WALK_FORWARD_PERIOD, "the dates to score")

    parser = add_command(subparsers, "report", _report)
    parser.add_argument(
        "--reports", required=True, help="a runs store, Parquet path or table:NAME"
    )
    parser.add_argument(
        "--target", required=True, help="the store to publish the curves in"
    )

    parser = add_command(subparsers, "nightly", _nightly)
    parser.add_argument(
        "--snapshots", required=True, help="the landed market snapshots"
    )
    parser.add_argument(
        "--trade-date", type=date.fromisoformat, help="default: every stamped date"
    )
    for store in ("bars", "panel", "models", "picks"):
        parser.add_argument(f"--{store}", required=True, help=f"the {store} store")
    parser.add_argument(
        "--count", type=int, default=10, help=f"picks per date ({_DEFAULT_HELP})"
    )
    add_score_sources(parser, required=False)


def _add_training_options(parser: ArgumentParser, defaults: Boosting) -> None:
    parser.add_argument("--panel", required=True, help="the panel store")
    parser.add_argument("--trees", type=int, default=defaults.trees, help=_DEFAULT_HELP)
    parser.add_argument("--depth", type=int, default=defaults.depth, help=_DEFAULT_HELP)
    parser.add_argument("--rate", type=float, default=defaults.rate, help=_DEFAULT_HELP)
    parser.set_defaults(boosting=defaults)


def _add_backtest_options(parser: ArgumentParser) -> None:
    _add_training_options(parser, RANKER_PARAMS)
    rules = TradingRules()
    parser.add_argument("--runs", required=True, help="the store that records all runs")
    parser.add_argument(
        "--patience", type=int, default=EARLY_STOPPING_ROUNDS, help=_DEFAULT_HELP
    )
    parser.add_argument("--picks", type=int, default=rules.sizes[0], help=_DEFAULT_HELP)
    parser.add_argument(
        "--capital", type=float, default=rules.capital, help=_DEFAULT_HELP
    )
    parser.add_argument("--benchmark", default=rules.benchmark, help=_DEFAULT_HELP)
    parser.add_argument(
        "--price-limit", type=float, default=rules.price_limit, help=_DEFAULT_HELP
    )
    for name, period in Segments().by_name().items():
        add_period(parser, f"--{name}", period, f"the {name} segment")


def _build_boosting_config(options: Namespace) -> Boosting:
    return replace(
        options.boosting, trees=options.trees, depth=options.depth, rate=options.rate
    )


def _research(spark: SparkSession, options: Namespace) -> None:
    """Train the classifier and list the stocks most likely to rise during the next session."""
    panel = PanelStore.at(spark, options.panel).read()
    result = run_research(
        panel, _build_boosting_config(options), options.period, options.cutoff
    )
    if options.models:
        result.save(Store(spark, options.models))
    display_columns = {name: format_ratio(name) for name in PICK_FACTORS}
    display_columns["probability"] = format_percent("probability")
    result.picks(options.picks).withColumns(display_columns).orderBy("pick_rank").show(
        options.picks, False
    )


def _backtest(spark: SparkSession, options: Namespace) -> None:
    """Train the ranking model, backtest its daily picks and record the run."""
    segments = Segments(options.train, options.valid, options.test)
    rules = TradingRules(
        sizes=[options.picks],
        price_limit=options.price_limit,
        capital=options.capital,
        benchmark=options.benchmark,
    )
    panel = PanelStore.at(spark, options.panel).read()
    signal_df = build_ranking_signal(
        panel, segments, _build_boosting_config(options), options.patience
    )
    runs_store = Store(spark, options.runs)
    run = record_backtest(
        signal_df, panel.values, panel.calendar, runs_store, segments.test, rules
    )
    format_metrics(run.summary).show(truncate=False, vertical=True)


def _walk_forward(spark: SparkSession, options: Namespace) -> None:
    """Publish a signal from models retrained on a rolling window."""
    folds = build_rolling_folds(
        options.period, options.fold_months, options.history_months
    )
    signal_df = score_walk_forward(
        PanelStore.at(spark, options.panel).read(),
        folds,
        _build_boosting_config(options),
    )
    published_df = publish_signal(signal_df, Store(spark, options.target))
    print(f"Scored {published_df.count()} rows in {len(folds)} folds.")


def _report(spark: SparkSession, options: Namespace) -> None:
    """Compare the latest backtest run with its benchmark."""
    try:
        reports_df = read_table(spark, options.reports, stored_as=REPORTS)
    except FileNotFoundError:
        print(NO_REPORT_MESSAGE)
        return
    print(report_latest_run(reports_df, Store(spark, options.target)).text)


def _nightly(spark: SparkSession, options: Namespace) -> None:
    """Load new snapshots, extend the panel and publish each new date's picks."""
    run_nightly(
        read_snapshots(spark, options.snapshots, options.trade_date),
        Store(spark, options.bars),
        PanelStore.at(spark, options.panel),
        Store(spark, options.models),
        Store(spark, options.picks),
        options.count,
        news=read_table(spark, options.news) if options.news else None,
        alpha=read_table(spark, options.alpha) if options.alpha else None,
    )
