-- The bars of each date's earliest snapshot that has any.
-- uses: parsed_snapshots
SELECT
    row_id,
    raw_code AS ts_code,
    trade_date,
    coalesce(open, 0) AS open,
    coalesce(high, 0) AS high,
    coalesce(low, 0) AS low,
    coalesce(close, 0) AS close,
    coalesce(pre_close, 0) AS pre_close,
    coalesce(change, 0) AS change,
    coalesce(pct_chg, 0) AS pct_chg,
    coalesce(vol, 0) AS vol,
    coalesce(amount, 0) AS amount,
    coalesce(turnover_rate, 0) AS turnover_rate
FROM parsed_snapshots
WHERE raw_code IS NOT NULL
QUALIFY fetched_at = min(fetched_at) OVER (PARTITION BY trade_date)
