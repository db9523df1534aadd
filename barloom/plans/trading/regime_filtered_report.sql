-- uses: portfolio_report, trading_calendar, first_bars
WITH regimes AS (
    SELECT next_date, avg(close) OVER (ORDER BY trade_date ROWS 19 PRECEDING) - close > 1e-6 AS is_weak
    FROM trading_calendar LEFT JOIN (FROM first_bars WHERE symbol = 'SH000300') USING (trade_date)
)
SELECT *, 1000000 * product(1 + filtered_ret) OVER (ORDER BY trade_date) AS account_value
FROM (
    SELECT trade_date, coalesce(is_weak, false) AS in_cash, ret, CASE WHEN is_weak THEN 0 ELSE ret END AS filtered_ret
    FROM portfolio_report LEFT JOIN regimes ON next_date = trade_date
)
