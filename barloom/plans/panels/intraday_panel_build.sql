WITH bars AS (
    SELECT
        upper(trim(ts_code, ' ')) AS symbol,
        date_trunc('second', bar_time) AS slot,
        CASE WHEN isfinite(open) THEN open END AS open,
        CASE WHEN isfinite(high) THEN high END AS high,
        CASE WHEN isfinite(low) THEN low END AS low,
        CASE WHEN isfinite(close) THEN close END AS close,
        CASE WHEN isfinite(volume) THEN volume END AS volume,
        CASE WHEN isfinite(amount) THEN amount END AS amount
    FROM minute_bars
    WHERE ts_code IS NOT NULL AND bar_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, slot ORDER BY row_id) = 1
),
calendar AS (
    SELECT slot, CAST(row_number() OVER (ORDER BY slot) - 1 AS INTEGER) AS slot_idx
    FROM (SELECT DISTINCT slot FROM bars)
)
SELECT symbol, slot AS bar_time, slot_idx, open, high, low, close, volume, amount
FROM (SELECT symbol, min(slot) AS first_slot, max(slot) AS last_slot FROM bars GROUP BY symbol)
JOIN calendar ON slot BETWEEN first_slot AND last_slot
LEFT JOIN bars USING (symbol, slot)
