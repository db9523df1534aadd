-- uses: ranked_scores
SELECT trade_date, pick_rank, symbol, score
FROM ranked_scores
WHERE strategy_name = 'multi_factor_v1' AND pick_rank <= 5
