-- uses: market_panel_export, stored_ranges, correction_lines
WITH lines AS (
    SELECT * EXCLUDE (file_id, line_no)
    FROM correction_lines
    QUALIFY row_number() OVER (PARTITION BY folder, symbol, trade_date ORDER BY file_id, line_no) = 1
),
history AS (SELECT * EXCLUDE (folder) FROM lines WHERE folder = 'history'),
daily AS (SELECT * EXCLUDE (folder) FROM lines WHERE folder = 'daily'),
history_ranges AS (SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date FROM history GROUP BY symbol),
daily_ranges AS (SELECT symbol, min(trade_date) AS first_daily, max(trade_date) AS last_daily FROM daily GROUP BY symbol),
stored_dates AS (SELECT DISTINCT trade_date FROM market_panel_export),
calendar AS (
    SELECT trade_date, CAST(row_number() OVER (ORDER BY trade_date) - 1 AS INTEGER) AS date_idx
    FROM (FROM stored_dates UNION SELECT trade_date FROM daily WHERE trade_date > ALL (FROM stored_dates))
),
replaced AS (
    SELECT symbol, trade_date, history.* EXCLUDE (symbol, trade_date)
    FROM history_ranges
    JOIN stored_dates ON trade_date BETWEEN first_date AND last_date
    LEFT JOIN history USING (symbol, trade_date)
),
fixed AS (
    SELECT * EXCLUDE (date_idx) FROM market_panel_export WHERE symbol NOT IN (SELECT symbol FROM replaced)
    UNION ALL
    FROM replaced
),
bounds AS (
    SELECT symbol, coalesce(stored_start, first_date) AS listed_start, coalesce(stored_end, last_date) AS former_end, last_row, first_daily, last_daily
    FROM stored_ranges
    FULL JOIN history_ranges USING (symbol)
    FULL JOIN daily_ranges USING (symbol)
    LEFT JOIN (SELECT symbol, max(trade_date) AS last_row FROM fixed GROUP BY symbol) USING (symbol)
),
added AS (
    SELECT symbol, trade_date, daily.* EXCLUDE (symbol, trade_date)
    FROM bounds
    JOIN calendar ON trade_date BETWEEN coalesce(last_row + 1, listed_start, first_daily) AND last_daily
    LEFT JOIN (
        SELECT daily.* FROM daily JOIN bounds USING (symbol) WHERE coalesce(trade_date > greatest(former_end, last_row), true)
    ) AS daily USING (symbol, trade_date)
    WHERE coalesce(last_daily > greatest(former_end, last_row), true)
)
SELECT symbol, trade_date, date_idx, panel.* EXCLUDE (symbol, trade_date), greatest(former_end, last_daily) AS listed_end
FROM (FROM fixed UNION ALL FROM added) AS panel JOIN calendar USING (trade_date) JOIN bounds USING (symbol)
