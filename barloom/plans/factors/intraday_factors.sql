-- uses: intraday_panel_build
SELECT
    symbol,
    bar_time,
    (high - low) / nullif(lag(close) OVER w, 0) AS amplitude,
    (CASE WHEN open < close THEN open ELSE close END - low) / nullif(close, 0) AS lower_shadow_ratio,
    volume / nullif(avg(volume) OVER w20, 0) AS volume_ratio_20,
    close / nullif(lag(close, 20) OVER w, 0) - 1 AS return_20,
    stddev_samp(close) OVER w20 / nullif(avg(close) OVER w20, 0) AS volatility_20,
    avg(CASE WHEN close > open THEN 1 ELSE 0 END) OVER w14 / 14 AS rsi_sim_14
FROM intraday_panel_build
WINDOW
    w AS (PARTITION BY symbol ORDER BY bar_time),
    w14 AS (PARTITION BY symbol ORDER BY bar_time ROWS 13 PRECEDING),
    w20 AS (PARTITION BY symbol ORDER BY bar_time ROWS 19 PRECEDING)
