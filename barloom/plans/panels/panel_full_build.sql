-- uses: first_lines
WITH calendar AS (
    SELECT trade_date, CAST(row_number() OVER (ORDER BY trade_date) - 1 AS INTEGER) AS date_idx
    FROM (SELECT DISTINCT trade_date FROM first_lines)
)
SELECT symbol, trade_date, date_idx, first_lines.* EXCLUDE (symbol, trade_date)
FROM (SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date FROM first_lines GROUP BY symbol)
JOIN calendar ON trade_date BETWEEN first_date AND last_date
LEFT JOIN first_lines USING (symbol, trade_date)
