-- uses: factor_table, daily_ranks
SELECT
    symbol,
    trade_date,
    max(centred) FILTER (factor_name = 'amplitude') AS amplitude,
    max(centred) FILTER (factor_name = 'lower_shadow_ratio') AS lower_shadow_ratio,
    max(centred) FILTER (factor_name = 'turnover') AS turnover,
    max(centred) FILTER (factor_name = 'turnover_ratio_5d') AS turnover_ratio_5d,
    max(centred) FILTER (factor_name = 'vol_shrink_20d') AS vol_shrink_20d,
    max(centred) FILTER (factor_name = 'return_20d') AS return_20d,
    max(centred) FILTER (factor_name = 'volatility_20d') AS volatility_20d,
    max(centred) FILTER (factor_name = 'rsi_sim_14') AS rsi_sim_14
FROM (SELECT symbol, trade_date FROM factor_table)
LEFT JOIN (SELECT *, (mean_rank / value_count - 0.5) * 3.46 AS centred FROM daily_ranks) USING (symbol, trade_date)
GROUP BY symbol, trade_date
