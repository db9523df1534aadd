-- The scores dated on a session, with that session's close and the next session's prices.
-- uses: ranked_scores, trading_calendar, first_bars
SELECT
    ranked_scores.*,
    date_idx,
    next_date,
    today.close,
    tomorrow.open AS next_open,
    tomorrow.high AS next_high,
    tomorrow.close AS next_close
FROM ranked_scores
JOIN trading_calendar USING (trade_date)
LEFT JOIN first_bars AS today USING (symbol, trade_date)
LEFT JOIN first_bars AS tomorrow ON tomorrow.symbol = ranked_scores.symbol AND tomorrow.trade_date = next_date
