-- The index's return on every session of the test period.
-- uses: trading_calendar, session_returns
SELECT trade_date, coalesce(session_return, 0) AS bench
FROM trading_calendar
LEFT JOIN (FROM session_returns WHERE symbol = 'SH000300') USING (trade_date)
WHERE trade_date BETWEEN DATE '2024-07-01' AND DATE '2025-12-30'
