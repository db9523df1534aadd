-- The score that each of the two exported strategies sent first for a code and date.
SELECT
    ts_code,
    trade_date,
    max(alpha_score) FILTER (strategy_name = 'sector_rotation_v1') AS sector_score,
    max(alpha_score) FILTER (strategy_name = 'multi_factor_v1') AS total_score
FROM (
    SELECT * FROM stock_daily_alpha
    QUALIFY row_number() OVER (PARTITION BY ts_code, trade_date, strategy_name ORDER BY row_id) = 1
)
GROUP BY ts_code, trade_date
