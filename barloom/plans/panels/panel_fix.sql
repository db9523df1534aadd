-- uses: market_panel_export, first_lines_by_folder
WITH batch AS (SELECT * EXCLUDE (folder) FROM first_lines_by_folder WHERE folder = 'history'),
calendar AS (SELECT DISTINCT trade_date, date_idx FROM market_panel_export),
fixed AS (
    SELECT symbol, trade_date, date_idx, batch.* EXCLUDE (symbol, trade_date)
    FROM (SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date FROM batch GROUP BY symbol)
    JOIN calendar ON trade_date BETWEEN first_date AND last_date
    LEFT JOIN batch USING (symbol, trade_date)
)
SELECT * FROM market_panel_export WHERE symbol NOT IN (SELECT symbol FROM fixed)
UNION ALL
SELECT * FROM fixed
