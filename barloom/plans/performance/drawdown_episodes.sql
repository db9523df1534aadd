-- uses: equity_curves
WITH numbered AS (
    SELECT *, row_number() OVER w AS session, lead(trade_date) OVER w AS next_date
    FROM equity_curves
    WHERE series = 'strategy'
    WINDOW w AS (PARTITION BY run_id ORDER BY trade_date)
),
under_water AS (
    SELECT *, session - row_number() OVER (PARTITION BY run_id ORDER BY trade_date) AS spell
    FROM numbered
    WHERE peak > 0 AND drawdown < -1e-9
)
SELECT
    run_id,
    min(trade_date) AS start_date,
    max(trade_date) AS end_date,
    min(trade_date) FILTER (drawdown - deepest <= 1e-9) AS trough_date,
    last(next_date ORDER BY trade_date) AS recovery_date,
    count(*) AS sessions,
    min(drawdown) AS depth
FROM (SELECT *, min(drawdown) OVER (PARTITION BY run_id, spell) AS deepest FROM under_water)
GROUP BY run_id, spell
