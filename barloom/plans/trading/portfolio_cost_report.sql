-- uses: portfolio_report, rebalance_list
SELECT *, 1000000 * product(1 + net_ret) OVER (ORDER BY trade_date) AS account_value
FROM (
    SELECT
        trade_date,
        count(*) FILTER (side = 'buy') / 5 AS bought,
        count(*) FILTER (side = 'sell') / 5 AS sold,
        0.0015 * bought + 0.0025 * sold AS cost,
        ret,
        ret - cost AS net_ret
    FROM portfolio_report LEFT JOIN rebalance_list USING (trade_date)
    GROUP BY trade_date, ret
)
