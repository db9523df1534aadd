-- uses: factor_table, first_bars
WITH new_dates AS (SELECT DISTINCT trade_date FROM stock_daily ORDER BY trade_date DESC LIMIT 5),
touched AS (
    SELECT symbol, max(trade_date) FILTER (NOT is_new) AS stored_end
    FROM (SELECT *, trade_date IN (FROM new_dates) AS is_new FROM first_bars)
    GROUP BY symbol
    HAVING bool_or(is_new)
)
SELECT
    symbol,
    trade_date,
    CASE WHEN trade_date = stored_end THEN 'update' ELSE 'insert' END AS change_type,
    factor_table.* EXCLUDE (symbol, trade_date)
FROM factor_table JOIN touched USING (symbol)
WHERE stored_end IS NULL OR trade_date >= stored_end
