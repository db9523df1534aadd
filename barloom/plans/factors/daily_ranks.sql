-- The average rank within its date of every non-null factor value and label.
-- uses: factor_table
SELECT
    symbol,
    trade_date,
    factor_name,
    rank() OVER (PARTITION BY trade_date, factor_name ORDER BY round(factor_value, 9))
        + (count(*) OVER (PARTITION BY trade_date, factor_name, round(factor_value, 9) + 0) - 1) / 2 AS mean_rank,
    count(*) OVER (PARTITION BY trade_date, factor_name) AS value_count
FROM factor_table
UNPIVOT (factor_value FOR factor_name IN (COLUMNS(* EXCLUDE (symbol, trade_date, label_max_ret))))
