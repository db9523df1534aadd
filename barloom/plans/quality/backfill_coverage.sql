-- uses: listed_codes, parsed_history
SELECT
    ts_code,
    count(row_id) AS landed_rows,
    count(row_id) FILTER (trade_date IS NULL) AS bad_date_rows,
    count(*) FILTER (in_period) AS loaded_rows,
    min(trade_date) FILTER (in_period) AS first_date,
    max(trade_date) FILTER (in_period) AS last_date,
    loaded_rows > 0 AS loaded
FROM listed_codes
LEFT JOIN (
    SELECT *, trade_date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31' AS in_period FROM parsed_history
) USING (ts_code)
GROUP BY ts_code
