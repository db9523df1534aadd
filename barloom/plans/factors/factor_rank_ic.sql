-- uses: factor_table
WITH cells AS (
    SELECT
        trade_date,
        factor_name,
        round(factor_value, 9) + 0 AS x,
        round(label, 9) + 0 AS y,
        factor_value IS NOT NULL AND label IS NOT NULL AS is_pair
    FROM factor_table
    UNPIVOT INCLUDE NULLS (
        factor_value FOR factor_name IN (COLUMNS(* EXCLUDE (symbol, trade_date, label_max_ret, label)))
    )
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY trade_date, factor_name, is_pair ORDER BY x)
            + (count(*) OVER (PARTITION BY trade_date, factor_name, is_pair, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY trade_date, factor_name, is_pair ORDER BY y)
            + (count(*) OVER (PARTITION BY trade_date, factor_name, is_pair, y) - 1) / 2 AS y_rank
    FROM cells
)
SELECT
    trade_date,
    factor_name,
    count(*) FILTER (is_pair) AS pair_count,
    CASE
        WHEN count(DISTINCT x) FILTER (is_pair) > 1 AND count(DISTINCT y) FILTER (is_pair) > 1
        THEN corr(x_rank, y_rank) FILTER (is_pair)
    END AS rank_ic
FROM ranked
GROUP BY trade_date, factor_name
