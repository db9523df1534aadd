-- uses: portfolio_holdings, trading_calendar, session_returns, first_bars
WITH closes AS (SELECT trade_date, close FROM first_bars WHERE symbol = 'SH000300' AND close > 0),
peaks AS (
    SELECT trade_date AS peak_date, close AS peak, lead(trade_date) OVER (ORDER BY trade_date) AS next_peak
    FROM (FROM closes QUALIFY close = max(close) OVER (ORDER BY trade_date))
),
falls AS (
    SELECT peak_date, first(trade_date ORDER BY close, trade_date) AS trough_date, min(close) / peak - 1 AS index_return
    FROM peaks JOIN closes ON trade_date > peak_date AND (next_peak IS NULL OR trade_date < next_peak)
    GROUP BY peak_date, peak
    HAVING index_return <= -0.1
),
returns AS (
    SELECT sessions.trade_date, coalesce(sum(weight * session_return), 0) AS ret
    FROM trading_calendar AS sessions
    LEFT JOIN portfolio_holdings AS held ON held.trade_date = previous_date
    LEFT JOIN session_returns AS moved ON moved.symbol = held.symbol AND moved.trade_date = sessions.trade_date
    GROUP BY sessions.trade_date
),
curves AS (
    SELECT *, product(1 + ret) OVER (PARTITION BY peak_date ORDER BY trade_date) AS nav
    FROM falls JOIN returns ON trade_date > peak_date AND trade_date <= trough_date
)
SELECT
    peak_date,
    trough_date,
    count(*) AS sessions,
    index_return,
    arg_max(nav, trade_date) - 1 AS strategy_return,
    min(ret) AS worst_ret,
    min(nav / highest - 1) AS max_drawdown
FROM (SELECT *, greatest(1, max(nav) OVER (PARTITION BY peak_date ORDER BY trade_date)) AS highest FROM curves)
GROUP BY peak_date, trough_date, index_return
