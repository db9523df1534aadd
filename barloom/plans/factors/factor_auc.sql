-- The area from the rank sum of the positives.
-- uses: classifier_dataset
WITH scores AS (
    SELECT segment, factor_name, label_class, round(factor_value, 9) + 0 AS score
    FROM (SELECT * EXCLUDE (symbol, trade_date, label_max_ret) FROM classifier_dataset)
    UNPIVOT (factor_value FOR factor_name IN (COLUMNS(* EXCLUDE (segment, label_class))))
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY segment, factor_name ORDER BY score)
            + (count(*) OVER (PARTITION BY segment, factor_name, score) - 1) / 2 AS mean_rank
    FROM scores
)
SELECT
    segment,
    factor_name,
    count(*) FILTER (label_class = 1) AS positives,
    count(*) FILTER (label_class = 0) AS negatives,
    (sum(mean_rank * label_class) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY segment, factor_name
