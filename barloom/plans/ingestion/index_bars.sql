-- The bars of the fresh index series.
-- uses: parsed_index
SELECT
    row_id, 'SH000300' AS ts_code, trade_date, open, high, low, close, pre_close,
    close - pre_close AS change,
    (close - pre_close) / nullif(pre_close, 0) * 100 AS pct_chg,
    volume AS vol,
    0::DOUBLE AS amount,
    0::DOUBLE AS turnover_rate
FROM (
    SELECT *, coalesce(lag(close) OVER (ORDER BY trade_date, row_id), open) AS pre_close
    FROM parsed_index
    WHERE trade_date IS NOT NULL
)
