-- Every stored bar with its sentiment and each pair of its alpha scores.
-- uses: daily_sentiment
SELECT
    bars.row_id,
    ts_code,
    trade_date,
    CASE WHEN isfinite(open) THEN open END AS open,
    CASE WHEN isfinite(close) THEN close END AS close,
    CASE WHEN isfinite(high) THEN high END AS high,
    CASE WHEN isfinite(low) THEN low END AS low,
    CASE WHEN isfinite(vol) THEN vol END AS volume,
    CASE WHEN isfinite(amount) THEN amount END AS amount,
    1::DOUBLE AS factor,
    CASE WHEN isfinite(turnover_rate) THEN turnover_rate ELSE 0 END AS turnover,
    coalesce(sentiment, 0) AS sentiment,
    CASE WHEN isfinite(sector.alpha_score) THEN sector.alpha_score ELSE 0 END AS sector_score,
    CASE WHEN isfinite(total.alpha_score) THEN total.alpha_score ELSE 0 END AS total_score
FROM stock_daily AS bars
LEFT JOIN daily_sentiment USING (ts_code, trade_date)
LEFT JOIN (FROM stock_daily_alpha WHERE strategy_name = 'sector_rotation_v1') AS sector USING (ts_code, trade_date)
LEFT JOIN (FROM stock_daily_alpha WHERE strategy_name = 'multi_factor_v1') AS total USING (ts_code, trade_date)
