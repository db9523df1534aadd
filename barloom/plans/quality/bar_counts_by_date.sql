WITH bars AS (SELECT upper(trim(ts_code, ' ')) AS symbol, trade_date FROM stock_daily),
ranges AS (SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date FROM bars GROUP BY symbol)
SELECT
    trade_date,
    count(*) AS bar_rows,
    count(DISTINCT symbol) AS symbols,
    (SELECT count(*) FROM ranges WHERE bars.trade_date BETWEEN first_date AND last_date) AS expected_symbols,
    bool_or(symbol = 'SH000300') AS has_index,
    CAST(sum(count(*)) OVER (ORDER BY trade_date) AS BIGINT) AS total_rows
FROM bars
GROUP BY trade_date
