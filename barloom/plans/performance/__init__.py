"""Performance analysis of recorded backtest runs."""
