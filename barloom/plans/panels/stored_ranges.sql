-- The instrument list of the exported panel.
SELECT
    upper(trim(replace(replace(ts_code, '/', '_'), '\', '_'), ' ')) AS symbol,
    min(trade_date) AS stored_start,
    max(trade_date) AS stored_end
FROM stock_daily
WHERE trim(ts_code, ' ') <> ''
GROUP BY symbol
