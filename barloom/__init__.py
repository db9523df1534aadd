"""Market-data research on Spark: from vendor downloads to panels, factors, models and backtests."""

__version__ = "0.1.0"
