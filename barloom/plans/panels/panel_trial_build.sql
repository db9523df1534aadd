-- uses: first_lines
WITH kept AS (
    SELECT * FROM first_lines WHERE symbol IN (SELECT DISTINCT symbol FROM first_lines ORDER BY symbol LIMIT 10)
),
calendar AS (
    SELECT trade_date, CAST(row_number() OVER (ORDER BY trade_date) - 1 AS INTEGER) AS date_idx
    FROM (SELECT DISTINCT trade_date FROM kept)
)
SELECT symbol, trade_date, date_idx, close, volume, turnover
FROM (SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date FROM kept GROUP BY symbol)
JOIN calendar ON trade_date BETWEEN first_date AND last_date
LEFT JOIN kept USING (symbol, trade_date)
