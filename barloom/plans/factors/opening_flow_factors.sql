WITH bars AS (
    SELECT
        upper(trim(ts_code, ' ')) AS symbol,
        date_trunc('second', bar_time) AS slot,
        CAST(slot AS TIME) > TIME '09:30:00' AND CAST(slot AS TIME) <= TIME '10:00:00' AS is_opening,
        open,
        close,
        amount
    FROM minute_bars
    WHERE ts_code IS NOT NULL AND bar_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, slot ORDER BY row_id) = 1
)
SELECT
    symbol,
    CAST(slot AS DATE) AS trade_date,
    count(*) FILTER (is_opening) AS opening_bars,
    coalesce(sum(amount) FILTER (is_opening AND isfinite(amount)), 0) AS opening_amount,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS day_amount,
    opening_amount / nullif(day_amount, 0) AS opening_share,
    arg_max(close, slot) FILTER (is_opening AND isfinite(close))
        / nullif(arg_min(open, slot) FILTER (is_opening AND isfinite(open)), 0) - 1 AS opening_return
FROM bars
GROUP BY symbol, trade_date
