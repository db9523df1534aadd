-- uses: factor_table
SELECT
    symbol,
    trade_date,
    CASE WHEN trade_date < DATE '2024-07-01' THEN 'train' ELSE 'test' END AS segment,
    coalesce(amplitude, 0) AS amplitude,
    coalesce(lower_shadow_ratio, 0) AS lower_shadow_ratio,
    coalesce(turnover, 0) AS turnover,
    coalesce(turnover_ratio_5d, 0) AS turnover_ratio_5d,
    coalesce(vol_shrink_20d, 0) AS vol_shrink_20d,
    coalesce(return_20d, 0) AS return_20d,
    coalesce(volatility_20d, 0) AS volatility_20d,
    coalesce(rsi_sim_14, 0) AS rsi_sim_14,
    coalesce(label_max_ret, 0) AS label_max_ret,
    CASE WHEN label_max_ret > 0.04 THEN 1 ELSE 0 END AS label_class
FROM factor_table
WHERE trade_date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
