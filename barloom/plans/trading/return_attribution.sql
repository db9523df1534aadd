-- uses: all_earnings
SELECT
    symbol,
    count(*) AS sessions_held,
    count(*) FILTER (session_return > 0) AS winning_sessions,
    sum(weight * session_return) AS contribution,
    max(session_return) AS best_return,
    min(session_return) AS worst_return
FROM all_earnings
WHERE strategy_name = 'multi_factor_v1' AND top_k = 5
GROUP BY symbol
