-- uses: series_curves
SELECT
    run_id,
    series,
    count(*) AS sessions,
    arg_max(nav, trade_date) - 1 AS total_return,
    CASE
        WHEN isfinite(pow(arg_max(nav, trade_date), 252 / count(*)))
        THEN pow(arg_max(nav, trade_date), 252 / count(*)) - 1
    END AS annualized_return,
    CASE
        WHEN count(ret) < 2 THEN NULL
        WHEN min(ret) = max(ret) THEN 0
        ELSE avg(ret) / stddev_samp(ret) * sqrt(252)
    END AS sharpe,
    min((nav - peak) / nullif(peak, 0)) AS max_drawdown
FROM series_curves
WHERE run_id = (SELECT run_id FROM backtest_reports ORDER BY created_at DESC, run_id DESC LIMIT 1)
GROUP BY run_id, series
