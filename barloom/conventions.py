"""Market conventions and default research periods and thresholds."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """A date range with inclusive start and end dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"The period starts on {self.start}, after its end {self.end}"
            )

    def covers(self, column: str = "trade_date") -> Column:
        """Return a predicate that matches rows whose date is within the period."""
        return F.col(column).between(self.start, self.end)

    def overlaps(self, other: Period) -> bool:
        """Return whether the two periods share at least one date."""
        return self.start <= other.end and other.start <= self.end


@dataclass(frozen=True)
class Frequency:
    """The column names and data type of a panel's time axis."""

    name: str
    time_column: str
    index_column: str
    time_type: str

    @staticmethod
    def named(name: str) -> Frequency:
        """Create a frequency from its name.

        ``day`` uses dates; any other name, such as ``5min``, uses exchange-local timestamps.
        """
        if name == "day":
            return Frequency(name, "trade_date", "date_idx", "date")
        return Frequency(name, "bar_time", "slot_idx", "timestamp_ntz")


DAILY = Frequency.named("day")
MINUTE = Frequency.named("1min")

# The code of the benchmark index, which is stored alongside the stocks.
BENCHMARK = "SH000300"
SESSIONS_PER_YEAR = 252
# A move of this fraction or more counts as hitting the exchange's daily price limit.
PRICE_LIMIT = 0.095
# The classifier's positive class is a next-session gain strictly above this fraction.
RISE_THRESHOLD = 0.04

# The date range to load and the train/test split for each model.
HISTORY_PERIOD = Period(date(2020, 1, 1), date(2025, 12, 31))
CLASSIFIER_CUTOFF = date(2024, 7, 1)
TRAIN_PERIOD = Period(date(2021, 1, 1), date(2024, 6, 30))
TEST_PERIOD = Period(date(2024, 7, 1), date(2025, 12, 30))

# External strategies whose scores are joined to the bars.
SECTOR_STRATEGY = "sector_rotation_v1"
COMBINED_STRATEGY = "multi_factor_v1"

# The columns of the bars table, in schema order.
BAR_NUMERIC_COLUMNS = (
    "open",
    "high",
    "low",
    "close",
    "pre_close",
    "change",
    "pct_chg",
    "vol",
    "amount",
    "turnover_rate",
)
BAR_COLUMNS = ("ts_code", "trade_date", *BAR_NUMERIC_COLUMNS)

# Minute panels use MINUTE_FIELDS; bar files and the enriched panel use ENRICHED_FIELDS.
MINUTE_FIELDS = ("open", "high", "low", "close", "volume", "amount")
SCORE_FIELDS = ("sentiment", "sector_score", "total_score")
ENRICHED_FIELDS = (
    "open",
    "close",
    "high",
    "low",
    "volume",
    "amount",
    "factor",
    "turnover",
    *SCORE_FIELDS,
)
