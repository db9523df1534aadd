-- The exact area, from the rank sum of the positives.
-- uses: scores_with_prices
WITH outcomes AS (
    SELECT
        strategy_name,
        CAST(year(trade_date) AS INTEGER) AS calendar_year,
        score + 0 AS score,
        next_high / nullif(close, 0) - 1 > 0.04 AS is_hit
    FROM scores_with_prices
    WHERE is_hit IS NOT NULL
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY strategy_name, calendar_year ORDER BY score)
            + (count(*) OVER (PARTITION BY strategy_name, calendar_year, score) - 1) / 2 AS mean_rank
    FROM outcomes
)
SELECT
    strategy_name,
    calendar_year,
    count(*) FILTER (is_hit) AS positives,
    count(*) FILTER (NOT is_hit) AS negatives,
    (sum(mean_rank) FILTER (is_hit) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY strategy_name, calendar_year
