-- uses: market_panel_export, first_lines_by_folder
WITH batch AS (SELECT * EXCLUDE (folder) FROM first_lines_by_folder WHERE folder = 'daily'),
dates AS (
    SELECT trade_date FROM market_panel_export
    UNION
    SELECT trade_date FROM batch WHERE trade_date > ALL (SELECT DISTINCT trade_date FROM market_panel_export)
),
calendar AS (
    SELECT trade_date, CAST(row_number() OVER (ORDER BY trade_date) - 1 AS INTEGER) AS date_idx
    FROM (SELECT DISTINCT trade_date FROM dates)
),
stored_ends AS (SELECT symbol, max(trade_date) AS stored_end FROM market_panel_export GROUP BY symbol)
SELECT * FROM market_panel_export
UNION ALL
SELECT symbol, trade_date, date_idx, batch.* EXCLUDE (symbol, trade_date)
FROM (SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date FROM batch GROUP BY symbol)
LEFT JOIN stored_ends USING (symbol)
JOIN calendar ON trade_date BETWEEN coalesce(stored_end + 1, first_date) AND last_date
LEFT JOIN batch USING (symbol, trade_date)
