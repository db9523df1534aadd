-- uses: enriched_csv_export, stored_ranges
SELECT
    'csv/' || symbol || '.csv' AS file_path,
    'date,open,close,high,low,volume,amount,factor,turnover,sentiment,sector_score,total_score' AS header,
    count(*) AS data_lines,
    min(trade_date) AS first_date,
    max(trade_date) AS last_date,
    sum(amount) AS amount_sum
FROM enriched_csv_export
GROUP BY symbol
UNION ALL
SELECT 'calendars/day.txt', NULL, count(DISTINCT trade_date), min(trade_date), max(trade_date), NULL
FROM enriched_csv_export
UNION ALL
SELECT 'instruments/all.txt', NULL, count(*), min(stored_start), max(stored_end), NULL
FROM stored_ranges
