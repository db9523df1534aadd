-- uses: aligned_panel
WITH marked AS (
    SELECT
        *,
        count(*) FILTER (NOT is_gap) OVER w AS bars_so_far,
        lag(close) OVER w AS previous_close,
        lead(close) OVER w AS next_close
    FROM aligned_panel
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT
    symbol,
    min(trade_date) AS gap_start,
    max(trade_date) AS gap_end,
    count(*) AS sessions,
    max(previous_close) AS close_before,
    max(next_close) AS close_after,
    close_after / nullif(close_before, 0) - 1 AS resume_return
FROM marked
WHERE is_gap
GROUP BY symbol, bars_so_far
