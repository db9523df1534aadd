-- uses: factor_table
SELECT
    CASE WHEN trade_date < DATE '2024-07-01' THEN 'train' ELSE 'test' END AS segment,
    count(*) AS sample_rows,
    count(*) FILTER (label_max_ret > 0.04) AS positives,
    count(*) FILTER (label_max_ret IS NULL) AS unknown_labels,
    positives / sample_rows AS positive_share
FROM factor_table
WHERE trade_date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
GROUP BY segment
