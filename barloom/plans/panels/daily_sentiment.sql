SELECT
    ts_code,
    trade_date,
    count(*) AS news_rows,
    count(*) FILTER (isfinite(score)) AS scored_rows,
    avg(score) FILTER (isfinite(score)) AS sentiment
FROM stock_news_sentiment
WHERE ts_code IS NOT NULL AND trade_date IS NOT NULL
GROUP BY ts_code, trade_date
