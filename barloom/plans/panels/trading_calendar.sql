SELECT
    trade_date,
    CAST(row_number() OVER w - 1 AS INTEGER) AS date_idx,
    lag(trade_date) OVER w AS previous_date,
    lead(trade_date) OVER w AS next_date
FROM (SELECT DISTINCT trade_date FROM stock_daily)
WINDOW w AS (ORDER BY trade_date)
