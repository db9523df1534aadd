-- uses: portfolio_holdings, trading_calendar
WITH carried AS (
    SELECT next_date AS trade_date, symbol, weight
    FROM portfolio_holdings JOIN trading_calendar USING (trade_date)
    WHERE next_date IS NOT NULL
)
SELECT
    trade_date,
    symbol,
    CASE WHEN carried.weight IS NULL THEN 'buy' WHEN held.weight IS NULL THEN 'sell' ELSE 'hold' END AS side,
    coalesce(held.weight, 0) - coalesce(carried.weight, 0) AS weight_change
FROM portfolio_holdings AS held FULL JOIN carried USING (trade_date, symbol)
