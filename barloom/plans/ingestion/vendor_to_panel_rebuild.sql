-- uses: history_bars, first_snapshot_bars, index_bars, daily_sentiment, first_alpha_scores
WITH rebuilt AS (
    SELECT 1 AS stage, * FROM history_bars WHERE ts_code <> 'SH000300'
    UNION ALL
    SELECT 2, * FROM first_snapshot_bars
    WHERE ts_code <> 'SH000300' AND trade_date NOT IN (SELECT trade_date FROM history_bars)
    UNION ALL
    SELECT 3, * FROM index_bars
),
firsts AS (
    SELECT *, upper(trim(replace(replace(ts_code, '/', '_'), '\', '_'), ' ')) AS symbol
    FROM rebuilt
    WHERE symbol <> ''
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY stage, row_id) = 1
),
calendar AS (
    SELECT trade_date, CAST(row_number() OVER (ORDER BY trade_date) - 1 AS INTEGER) AS date_idx
    FROM (SELECT DISTINCT trade_date FROM firsts)
),
enriched AS (
    SELECT
        symbol,
        trade_date,
        CASE WHEN isfinite(open) THEN open END AS open,
        CASE WHEN isfinite(close) THEN close END AS close,
        CASE WHEN isfinite(high) THEN high END AS high,
        CASE WHEN isfinite(low) THEN low END AS low,
        CASE WHEN isfinite(vol) THEN vol END AS volume,
        CASE WHEN isfinite(amount) THEN amount END AS amount,
        1::DOUBLE AS factor,
        CASE WHEN isfinite(turnover_rate) THEN turnover_rate ELSE 0 END AS turnover,
        CASE WHEN isfinite(sentiment) THEN sentiment ELSE 0 END AS sentiment,
        CASE WHEN isfinite(sector_score) THEN sector_score ELSE 0 END AS sector_score,
        CASE WHEN isfinite(total_score) THEN total_score ELSE 0 END AS total_score
    FROM firsts
    LEFT JOIN daily_sentiment USING (ts_code, trade_date)
    LEFT JOIN first_alpha_scores USING (ts_code, trade_date)
)
SELECT symbol, trade_date, date_idx, enriched.* EXCLUDE (symbol, trade_date)
FROM (SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date FROM firsts GROUP BY symbol)
JOIN calendar ON trade_date BETWEEN first_date AND last_date
LEFT JOIN enriched USING (symbol, trade_date)
