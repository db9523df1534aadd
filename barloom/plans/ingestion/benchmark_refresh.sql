-- uses: index_bars
SELECT ts_code, trade_date, open, high, low, close, pre_close, change, pct_chg, vol, amount, turnover_rate
FROM stock_daily
WHERE ts_code <> 'SH000300'
UNION ALL
SELECT * EXCLUDE (row_id) FROM index_bars
