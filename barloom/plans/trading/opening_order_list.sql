-- uses: scores_with_prices
SELECT
    trade_date AS signal_date,
    pick_rank,
    symbol,
    next_date AS entry_date,
    next_open / nullif(close, 0) - 1 AS open_change,
    CASE WHEN next_close IS NULL THEN 'suspended' WHEN open_change >= 0.095 THEN 'limit_up' ELSE 'buy' END AS status
FROM scores_with_prices
WHERE strategy_name = 'multi_factor_v1' AND pick_rank <= 5 AND next_date IS NOT NULL
