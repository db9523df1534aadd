WITH bars AS (
    SELECT
        upper(trim(ts_code, ' ')) AS symbol,
        trade_date,
        row_id,
        CASE WHEN isfinite(close) THEN close END AS finite_close,
        [
            CASE WHEN isfinite(number) THEN number + 0 END
            FOR number IN [open, high, low, close, pre_close, change, pct_chg, vol, amount, turnover_rate]
        ] AS numbers
    FROM stock_daily
)
SELECT
    symbol,
    trade_date,
    count(*) AS copies,
    count(DISTINCT numbers) AS versions,
    min(row_id) AS kept_row_id,
    first(finite_close ORDER BY row_id) AS kept_close,
    min(finite_close) AS min_close,
    max(finite_close) AS max_close
FROM bars
GROUP BY symbol, trade_date
HAVING count(*) > 1
