-- uses: all_earnings, benchmark_returns
SELECT *, 1000000 * product(1 + ret) OVER (ORDER BY trade_date) AS account_value
FROM (
    SELECT trade_date, count(symbol) AS positions, coalesce(sum(weight * session_return), 0) AS ret, bench
    FROM benchmark_returns
    LEFT JOIN (FROM all_earnings WHERE strategy_name = 'multi_factor_v1' AND top_k = 5) USING (trade_date)
    GROUP BY trade_date, bench
)
