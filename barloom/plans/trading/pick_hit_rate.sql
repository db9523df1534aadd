-- uses: scores_with_prices
SELECT
    strategy_name,
    CAST(date_trunc('month', trade_date) AS DATE) AS month_start,
    count(*) FILTER (pick_rank <= 10) AS picks,
    count(outcome) FILTER (pick_rank <= 10) AS known_picks,
    count(*) FILTER (pick_rank <= 10 AND outcome > 0.04) AS hits,
    hits / nullif(known_picks, 0) AS hit_rate,
    count(*) FILTER (outcome > 0.04) / nullif(count(outcome), 0) AS base_rate
FROM (SELECT *, next_high / nullif(close, 0) - 1 AS outcome FROM scores_with_prices)
GROUP BY strategy_name, month_start
