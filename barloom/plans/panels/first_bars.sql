-- The first stored bar of each symbol and date.
SELECT
    upper(trim(ts_code, ' ')) AS symbol,
    trade_date,
    CASE WHEN isfinite(open) THEN open END AS open,
    CASE WHEN isfinite(high) THEN high END AS high,
    CASE WHEN isfinite(low) THEN low END AS low,
    CASE WHEN isfinite(close) THEN close END AS close,
    CASE WHEN isfinite(vol) THEN vol END AS volume,
    CASE WHEN isfinite(amount) THEN amount END AS amount,
    CASE WHEN isfinite(turnover_rate) THEN turnover_rate ELSE 0 END AS turnover
FROM stock_daily
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id) = 1
