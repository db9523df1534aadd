-- uses: market_panel_export
SELECT
    symbol,
    trade_date,
    avg(sentiment) OVER w5 AS sentiment_mean_5d,
    total_score - lag(total_score) OVER w AS score_change_1d,
    stddev_samp(daily_return) OVER w20 AS return_sd_20d,
    avg(CASE WHEN sentiment > 0 THEN 1 ELSE 0 END) OVER w14 AS good_news_share_14d,
    CASE WHEN sector_score > 0.5 THEN close / nullif(lag(close, 5) OVER w, 0) - 1 ELSE 0 END AS hot_sector_return_5d,
    lead(close, 5) OVER w / nullif(close, 0) - 1 AS forward_return_5d
FROM (
    SELECT *, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY trade_date), 0) - 1 AS daily_return
    FROM market_panel_export
)
WINDOW
    w AS (PARTITION BY symbol ORDER BY trade_date),
    w5 AS (PARTITION BY symbol ORDER BY trade_date ROWS 4 PRECEDING),
    w14 AS (PARTITION BY symbol ORDER BY trade_date ROWS 13 PRECEDING),
    w20 AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
