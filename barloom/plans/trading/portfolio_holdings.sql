-- uses: all_holdings
SELECT trade_date, symbol, signal_date, weight
FROM all_holdings
WHERE strategy_name = 'multi_factor_v1' AND top_k = 5
