-- uses: factor_ranks
WITH cells AS (
    FROM factor_ranks
    UNPIVOT INCLUDE NULLS (centred FOR factor_name IN (COLUMNS(* EXCLUDE (symbol, trade_date))))
)
SELECT
    a.factor_name AS factor_a,
    b.factor_name AS factor_b,
    count(a.centred + b.centred) AS pair_count,
    CASE
        WHEN count(DISTINCT a.centred) FILTER (b.centred IS NOT NULL) > 1
            AND count(DISTINCT b.centred) FILTER (a.centred IS NOT NULL) > 1
        THEN corr(a.centred, b.centred)
    END AS correlation
FROM cells AS a JOIN cells AS b USING (symbol, trade_date)
WHERE a.factor_name < b.factor_name
GROUP BY factor_a, factor_b
