-- uses: bar_files_read, stored_ranges
WITH classed AS (
    SELECT
        symbol,
        stored_end,
        CASE
            WHEN row_number() OVER (PARTITION BY symbol, trade_date ORDER BY file_id, line_no) > 1 THEN 'repeated'
            WHEN trade_date <= stored_end THEN 'late'
            WHEN trade_date < (SELECT max(trade_date) FROM stock_daily)
                AND trade_date NOT IN (SELECT trade_date FROM stock_daily) THEN 'off calendar'
            ELSE 'accepted'
        END AS outcome
    FROM bar_files_read LEFT JOIN stored_ranges USING (symbol)
    WHERE folder = 'daily'
)
SELECT
    symbol,
    stored_end,
    count(*) AS batch_lines,
    count(*) FILTER (outcome = 'repeated') AS repeated_lines,
    count(*) FILTER (outcome = 'late') AS late_lines,
    count(*) FILTER (outcome = 'off calendar') AS off_calendar_lines,
    count(*) FILTER (outcome = 'accepted') AS accepted_lines
FROM classed
GROUP BY symbol, stored_end
