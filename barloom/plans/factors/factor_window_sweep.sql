-- uses: aligned_panel
SELECT
    symbol,
    trade_date,
    window_size,
    turnover / nullif(avg(turnover) OVER recent, 0) AS turnover_ratio,
    volume / nullif(avg(volume) OVER recent, 0) AS volume_ratio,
    close / nullif(lag(close, window_size) OVER w, 0) - 1 AS momentum,
    stddev_samp(close) OVER recent / nullif(avg(close) OVER recent, 0) AS volatility,
    avg(CASE WHEN close > open THEN 1 ELSE 0 END) OVER recent AS up_share
FROM (SELECT *, unnest([5, 14, 20, 60]) AS window_size FROM aligned_panel)
WINDOW
    w AS (PARTITION BY symbol, window_size ORDER BY trade_date),
    recent AS (PARTITION BY symbol, window_size ORDER BY trade_date ROWS window_size - 1 PRECEDING)
