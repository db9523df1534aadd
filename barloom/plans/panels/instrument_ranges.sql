-- uses: aligned_panel
SELECT
    symbol,
    min(trade_date) AS start_datetime,
    max(trade_date) AS end_datetime,
    min(date_idx) AS start_idx,
    count(*) AS sessions
FROM aligned_panel
WHERE symbol <> ''
GROUP BY symbol
