-- uses: series_curves
SELECT run_id, series, trade_date, nav, peak, (nav - peak) / nullif(peak, 0) AS drawdown
FROM series_curves
