-- uses: series_curves
SELECT
    run_id,
    count(*) AS sessions,
    arg_max(nav, trade_date) - 1 AS total_return,
    product(1 + coalesce(bench, 0)) - 1 AS bench_total_return,
    CASE
        WHEN isfinite(pow(arg_max(nav, trade_date), 252 / count(*)))
        THEN pow(arg_max(nav, trade_date), 252 / count(*)) - 1
    END AS annualized_return,
    CASE
        WHEN count(ret) < 2 THEN NULL
        WHEN min(ret) = max(ret) THEN 0
        ELSE avg(ret) / stddev_samp(ret) * sqrt(252)
    END AS sharpe,
    CASE
        WHEN count(ret - bench) < 2 THEN NULL
        WHEN min(ret - bench) = max(ret - bench) THEN 0
        ELSE avg(ret - bench) / stddev_samp(ret - bench) * sqrt(252)
    END AS information_ratio,
    min((nav - peak) / nullif(peak, 0)) AS max_drawdown
FROM series_curves
WHERE series = 'strategy'
GROUP BY run_id
