-- uses: first_snapshot_bars
SELECT ts_code, trade_date, open, high, low, close, pre_close, change, pct_chg, vol, amount, turnover_rate
FROM stock_daily
UNION ALL
SELECT * EXCLUDE (row_id)
FROM first_snapshot_bars
WHERE trade_date NOT IN (SELECT trade_date FROM stock_daily)
