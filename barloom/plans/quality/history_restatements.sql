-- uses: first_bars, parsed_history
WITH fresh AS (
    SELECT upper(trim(ts_code, ' ')) AS symbol, trade_date, close
    FROM parsed_history
    WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id) = 1
),
dates AS (
    SELECT
        symbol,
        trade_date,
        first_bars.symbol IS NOT NULL AS is_stored,
        fresh.symbol IS NOT NULL AS is_fresh,
        abs(first_bars.close - fresh.close) > 0.005 AS is_changed
    FROM first_bars FULL JOIN fresh USING (symbol, trade_date)
)
SELECT
    symbol,
    count(*) FILTER (is_stored AND is_fresh) AS shared_dates,
    count(*) FILTER (NOT is_fresh) AS stored_only_dates,
    count(*) FILTER (NOT is_stored) AS vendor_only_dates,
    count(*) FILTER (is_changed) AS changed_dates,
    min(trade_date) FILTER (is_changed) AS first_changed,
    max(trade_date) FILTER (is_changed) AS last_changed
FROM dates
GROUP BY symbol
