-- Each symbol's return since the previous session; null where it is undefined.
-- uses: aligned_panel
SELECT
    symbol,
    trade_date,
    close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY trade_date), 0) - 1 AS session_return
FROM aligned_panel
