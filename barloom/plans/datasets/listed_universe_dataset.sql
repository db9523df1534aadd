-- uses: factor_table, listed_codes
WITH listed AS (
    SELECT * FROM factor_table
    WHERE symbol IN (SELECT upper(trim(ts_code, ' ')) FROM listed_codes)
        AND trade_date BETWEEN DATE '2021-01-01' AND DATE '2025-12-30'
),
ranks AS (
    SELECT
        symbol,
        trade_date,
        factor_name,
        rank() OVER (PARTITION BY trade_date, factor_name ORDER BY round(factor_value, 9))
            + (count(*) OVER (PARTITION BY trade_date, factor_name, round(factor_value, 9) + 0) - 1) / 2 AS mean_rank,
        count(*) OVER (PARTITION BY trade_date, factor_name) AS value_count
    FROM listed
    UNPIVOT (factor_value FOR factor_name IN (COLUMNS(* EXCLUDE (symbol, trade_date, label_max_ret))))
)
SELECT
    symbol,
    trade_date,
    max(mean_rank / value_count) FILTER (factor_name = 'amplitude') AS amplitude,
    max(mean_rank / value_count) FILTER (factor_name = 'lower_shadow_ratio') AS lower_shadow_ratio,
    max(mean_rank / value_count) FILTER (factor_name = 'turnover') AS turnover,
    max(mean_rank / value_count) FILTER (factor_name = 'turnover_ratio_5d') AS turnover_ratio_5d,
    max(mean_rank / value_count) FILTER (factor_name = 'vol_shrink_20d') AS vol_shrink_20d,
    max(mean_rank / value_count) FILTER (factor_name = 'return_20d') AS return_20d,
    max(mean_rank / value_count) FILTER (factor_name = 'volatility_20d') AS volatility_20d,
    max(mean_rank / value_count) FILTER (factor_name = 'rsi_sim_14') AS rsi_sim_14,
    label
FROM (SELECT symbol, trade_date, label FROM listed WHERE label IS NOT NULL)
LEFT JOIN ranks USING (symbol, trade_date)
GROUP BY symbol, trade_date, label
