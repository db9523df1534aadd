-- uses: bar_files_read
WITH batch AS (SELECT trade_date, count(*) AS lines FROM bar_files_read WHERE folder = 'daily' GROUP BY trade_date),
stored_dates AS (SELECT DISTINCT trade_date, true AS is_stored FROM stock_daily),
dates AS (
    SELECT
        trade_date,
        CASE
            WHEN is_stored THEN 'stored'
            WHEN trade_date < (SELECT max(trade_date) FROM stored_dates) THEN 'ignored'
            ELSE 'added'
        END AS status,
        coalesce(lines, 0) AS batch_lines
    FROM stored_dates FULL JOIN batch USING (trade_date)
)
SELECT
    trade_date,
    status,
    CASE
        WHEN status <> 'ignored'
        THEN CAST(row_number() OVER (PARTITION BY status = 'ignored' ORDER BY trade_date) - 1 AS INTEGER)
    END AS date_idx,
    batch_lines
FROM dates
