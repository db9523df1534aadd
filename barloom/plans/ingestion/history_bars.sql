-- The bars that a backfill loads.
-- uses: parsed_history, listed_codes
SELECT
    row_id,
    ts_code,
    trade_date,
    coalesce(open, 0) AS open,
    coalesce(high, 0) AS high,
    coalesce(low, 0) AS low,
    coalesce(close, 0) AS close,
    coalesce(CASE WHEN lag(raw_close) OVER w IS NULL THEN open ELSE lag(close) OVER w END, 0) AS pre_close,
    coalesce(change, 0) AS change,
    coalesce(pct_chg, 0) AS pct_chg,
    coalesce(vol, 0) AS vol,
    coalesce(amount, 0) AS amount,
    coalesce(turnover_rate, 0) AS turnover_rate
FROM parsed_history
WHERE ts_code IN (SELECT ts_code FROM listed_codes)
    AND trade_date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date, row_id)
