-- uses: first_bars, trading_calendar
SELECT symbol, trade_date, date_idx, turnover IS NULL AS is_gap, open, high, low, close, volume, amount, turnover
FROM (SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date FROM first_bars GROUP BY symbol)
JOIN trading_calendar ON trade_date BETWEEN first_date AND last_date
LEFT JOIN first_bars USING (symbol, trade_date)
