-- The positions of every strategy at every portfolio size.
-- uses: scores_with_prices
WITH picks AS (
    SELECT
        *,
        next_close IS NOT NULL AND coalesce(next_close / nullif(close, 0) - 1 < 0.095, true) AS buyable,
        date_idx - row_number() OVER (PARTITION BY strategy_name, top_k, symbol ORDER BY date_idx) AS run
    FROM (SELECT *, unnest([1, 5, 10, 20]) AS top_k FROM scores_with_prices)
    WHERE pick_rank <= top_k AND next_date IS NOT NULL
),
held AS (
    SELECT * FROM picks
    QUALIFY date_idx >= min(date_idx) FILTER (buyable) OVER (PARTITION BY strategy_name, top_k, symbol, run)
)
SELECT strategy_name, top_k, next_date AS trade_date, symbol, held.trade_date AS signal_date, 1 / top_k AS weight
FROM held
