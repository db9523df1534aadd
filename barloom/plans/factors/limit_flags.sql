-- uses: aligned_panel
SELECT
    symbol,
    trade_date,
    close / nullif(previous_close, 0) - 1 AS close_change,
    open / nullif(previous_close, 0) - 1 AS open_change,
    coalesce(close_change >= 0.095, false) AS limit_up,
    coalesce(close_change <= -0.095, false) AS limit_down,
    coalesce(open_change >= 0.095, false) AS limit_up_at_open,
    close IS NULL AS suspended,
    NOT limit_up AND NOT suspended AS buyable,
    NOT limit_up_at_open AND NOT suspended AS buyable_at_open
FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_close FROM aligned_panel)
