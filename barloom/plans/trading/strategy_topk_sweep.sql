-- uses: all_earnings, benchmark_returns
WITH portfolios AS (
    SELECT strategy_name, unnest([1, 5, 10, 20]) AS top_k
    FROM (SELECT DISTINCT strategy_name FROM stock_daily_alpha WHERE strategy_name IS NOT NULL)
),
daily AS (
    SELECT strategy_name, top_k, trade_date, bench, coalesce(sum(weight * session_return), 0) AS ret
    FROM (SELECT *, unnest((SELECT list(trade_date) FROM benchmark_returns)) AS trade_date FROM portfolios)
    JOIN benchmark_returns USING (trade_date)
    LEFT JOIN all_earnings USING (strategy_name, top_k, trade_date)
    GROUP BY strategy_name, top_k, trade_date, bench
),
navs AS (SELECT *, product(1 + ret) OVER (PARTITION BY strategy_name, top_k ORDER BY trade_date) AS nav FROM daily),
peaks AS (SELECT *, max(nav) OVER (PARTITION BY strategy_name, top_k ORDER BY trade_date) AS peak FROM navs)
SELECT
    strategy_name,
    top_k,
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
    CASE
        WHEN count(ret - bench) < 2 THEN NULL
        WHEN min(ret - bench) = max(ret - bench) THEN 0
        ELSE avg(ret - bench) / stddev_samp(ret - bench) * sqrt(252)
    END AS information_ratio,
    min((nav - peak) / nullif(peak, 0)) AS max_drawdown
FROM peaks
GROUP BY strategy_name, top_k
