-- uses: bar_files_read, stored_ranges
WITH landed AS (
    SELECT
        CASE folder WHEN 'daily' THEN 'update' ELSE 'fix' END AS merge_mode,
        symbol,
        min(trade_date) AS first_date,
        max(trade_date) AS last_date
    FROM bar_files_read
    WHERE folder IN ('daily', 'history')
    GROUP BY ALL
),
merged AS (
    SELECT
        *,
        CASE
            WHEN stored_end IS NULL THEN 'new'
            WHEN merge_mode = 'update' AND last_date > stored_end THEN 'extended'
            ELSE 'unchanged'
        END AS status
    FROM (SELECT unnest(['update', 'fix']) AS merge_mode, * FROM stored_ranges)
    FULL JOIN landed USING (merge_mode, symbol)
)
SELECT
    merge_mode,
    symbol,
    coalesce(stored_start, first_date) AS start_datetime,
    CASE WHEN status = 'unchanged' THEN stored_end ELSE last_date END AS end_datetime,
    status
FROM merged
