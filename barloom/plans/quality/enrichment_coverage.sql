WITH sources AS (
    SELECT 'sentiment' AS source_name, ts_code, trade_date FROM stock_news_sentiment
    UNION ALL
    SELECT 'sector_score', ts_code, trade_date FROM stock_daily_alpha WHERE strategy_name = 'sector_rotation_v1'
    UNION ALL
    SELECT 'total_score', ts_code, trade_date FROM stock_daily_alpha WHERE strategy_name = 'multi_factor_v1'
),
of_bars AS (
    SELECT
        source_name,
        CAST(date_trunc('month', trade_date) AS DATE) AS month_start,
        count(*) AS bar_rows,
        count(*) FILTER (hits >= 1) AS matched_bars,
        count(*) FILTER (hits >= 2) AS multi_matched_bars
    FROM (SELECT unnest(['sentiment', 'sector_score', 'total_score']) AS source_name, * FROM stock_daily)
    LEFT JOIN (SELECT *, count(*) AS hits FROM sources GROUP BY ALL) USING (source_name, ts_code, trade_date)
    GROUP BY ALL
),
of_sources AS (
    SELECT
        source_name,
        CAST(date_trunc('month', trade_date) AS DATE) AS month_start,
        count(*) AS source_rows,
        count(*) FILTER (has_bar IS NULL) AS unmatched_rows
    FROM sources
    LEFT JOIN (SELECT DISTINCT ts_code, trade_date, true AS has_bar FROM stock_daily) USING (ts_code, trade_date)
    WHERE trade_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    source_name,
    month_start,
    coalesce(bar_rows, 0) AS bar_rows,
    coalesce(matched_bars, 0) AS matched_bars,
    coalesce(multi_matched_bars, 0) AS multi_matched_bars,
    coalesce(source_rows, 0) AS source_rows,
    coalesce(unmatched_rows, 0) AS unmatched_rows
FROM of_bars FULL JOIN of_sources USING (source_name, month_start)
