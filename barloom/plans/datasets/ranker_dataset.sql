-- uses: factor_table, factor_ranks, daily_ranks
WITH segments (segment, first_date, last_date) AS (
    VALUES
        ('train', DATE '2021-01-01', DATE '2024-06-30'),
        ('valid', DATE '2024-07-01', DATE '2025-12-30'),
        ('test', DATE '2024-07-01', DATE '2025-12-30')
)
SELECT
    segment,
    symbol,
    trade_date,
    coalesce(amplitude, 0) AS amplitude,
    coalesce(lower_shadow_ratio, 0) AS lower_shadow_ratio,
    coalesce(turnover, 0) AS turnover,
    coalesce(turnover_ratio_5d, 0) AS turnover_ratio_5d,
    coalesce(vol_shrink_20d, 0) AS vol_shrink_20d,
    coalesce(return_20d, 0) AS return_20d,
    coalesce(volatility_20d, 0) AS volatility_20d,
    coalesce(rsi_sim_14, 0) AS rsi_sim_14,
    label,
    CASE WHEN segment <> 'test' THEN (mean_rank / value_count - 0.5) * 3.46 END AS label_rank
FROM factor_ranks
JOIN (SELECT symbol, trade_date, label FROM factor_table) USING (symbol, trade_date)
LEFT JOIN (FROM daily_ranks WHERE factor_name = 'label') USING (symbol, trade_date)
JOIN segments ON trade_date BETWEEN first_date AND last_date
WHERE segment = 'test' OR label IS NOT NULL
