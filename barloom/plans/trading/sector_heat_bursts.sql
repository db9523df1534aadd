-- uses: aligned_panel, ranked_scores
WITH moves AS (
    SELECT
        symbol,
        trade_date,
        high / nullif(lag(close) OVER series, 0) - 1 AS burst_return,
        lead(close) OVER series / nullif(close, 0) - 1 AS next_return
    FROM aligned_panel
    WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)
),
heats AS (
    SELECT
        symbol,
        trade_date,
        score AS sector_score,
        (rank() OVER ascending + count(*) OVER ascending) / 2 / count(*) OVER (PARTITION BY trade_date) AS sector_heat
    FROM ranked_scores
    WHERE strategy_name = 'sector_rotation_v1'
    WINDOW ascending AS (PARTITION BY trade_date ORDER BY score)
)
SELECT
    symbol,
    trade_date,
    burst_return,
    sector_score,
    sector_heat,
    CASE WHEN sector_heat IS NULL THEN 'unscored' WHEN sector_heat > 0.5 THEN 'sector_backed' ELSE 'isolated' END AS burst_kind,
    next_return
FROM moves LEFT JOIN heats USING (symbol, trade_date)
WHERE burst_return > 0.04
