-- uses: portfolio_report, portfolio_holdings, trading_calendar, session_returns, first_bars
WITH spells AS (
    SELECT *, date_idx - row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS spell
    FROM portfolio_holdings JOIN trading_calendar USING (trade_date) LEFT JOIN session_returns USING (symbol, trade_date)
),
stops AS (
    SELECT symbol, spell, min(trade_date) FILTER (session_return < -0.05 AND trade_date > bought_on) AS stop_date
    FROM (SELECT *, min(trade_date) OVER (PARTITION BY symbol, spell) AS bought_on FROM spells)
    GROUP BY symbol, spell
),
earned AS (
    SELECT
        next_date,
        count(*) FILTER (spells.trade_date = stop_date) AS sales,
        sum(weight * (CASE WHEN spells.trade_date = stop_date THEN later.open ELSE later.close END / nullif(held.close, 0) - 1)) AS gain
    FROM spells
    JOIN stops USING (symbol, spell)
    LEFT JOIN first_bars AS held USING (symbol, trade_date)
    LEFT JOIN first_bars AS later ON later.symbol = spells.symbol AND later.trade_date = next_date
    WHERE stop_date IS NULL OR spells.trade_date <= stop_date
    GROUP BY next_date
)
SELECT *, 1000000 * product(1 + stopped_ret) OVER (ORDER BY trade_date) AS account_value
FROM (
    SELECT trade_date, coalesce(sales, 0) AS stop_sales, ret, coalesce(gain, 0) AS stopped_ret
    FROM portfolio_report LEFT JOIN earned ON next_date = trade_date
)
