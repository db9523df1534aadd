-- uses: aligned_panel
SELECT
    symbol,
    trade_date,
    (high - low) / nullif(lag(close) OVER w, 0) AS amplitude,
    (CASE WHEN open < close THEN open ELSE close END - low) / nullif(close, 0) AS lower_shadow_ratio,
    turnover,
    turnover / nullif(avg(turnover) OVER w5, 0) AS turnover_ratio_5d,
    volume / nullif(avg(volume) OVER w20, 0) AS vol_shrink_20d,
    close / nullif(lag(close, 20) OVER w, 0) - 1 AS return_20d,
    stddev_samp(close) OVER w20 / nullif(avg(close) OVER w20, 0) AS volatility_20d,
    avg(CASE WHEN close > open THEN 1 ELSE 0 END) OVER w14 / 14 AS rsi_sim_14,
    lead(high) OVER w / nullif(close, 0) - 1 AS label_max_ret,
    lead(close) OVER w / nullif(close, 0) - 1 AS label
FROM aligned_panel
WINDOW
    w AS (PARTITION BY symbol ORDER BY trade_date),
    w5 AS (PARTITION BY symbol ORDER BY trade_date ROWS 4 PRECEDING),
    w14 AS (PARTITION BY symbol ORDER BY trade_date ROWS 13 PRECEDING),
    w20 AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
