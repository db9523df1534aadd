-- What each position earns on a session of the test period.
-- uses: all_holdings, trading_calendar, session_returns
SELECT strategy_name, top_k, trade_date, symbol, weight, coalesce(session_return, 0) AS session_return
FROM (
    SELECT strategy_name, top_k, next_date AS trade_date, symbol, weight
    FROM all_holdings JOIN trading_calendar USING (trade_date)
)
LEFT JOIN session_returns USING (symbol, trade_date)
WHERE trade_date BETWEEN DATE '2024-07-01' AND DATE '2025-12-30'
