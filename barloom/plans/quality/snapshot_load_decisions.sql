WITH pulls AS (
    SELECT fetched_at, CAST(fetched_at AS DATE) AS trade_date, count(raw_code) AS quote_rows
    FROM vendor_snapshots
    GROUP BY fetched_at
),
counted AS (
    SELECT *, (SELECT count(*) FROM stock_daily WHERE trade_date = pulls.trade_date) AS stored_rows
    FROM pulls
)
SELECT
    *,
    CASE
        WHEN stored_rows > 0 THEN 'date_stored'
        WHEN quote_rows = 0 THEN 'empty'
        WHEN EXISTS (
            FROM pulls
            WHERE trade_date = counted.trade_date AND fetched_at < counted.fetched_at AND quote_rows > 0
        ) THEN 'later_pull'
        ELSE 'loaded'
    END AS outcome
FROM counted
