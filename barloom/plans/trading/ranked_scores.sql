-- Each strategy's first finite score per symbol and date, ranked within the date.
WITH scores AS (
    SELECT strategy_name, trade_date, upper(trim(ts_code, ' ')) AS symbol, alpha_score AS score
    FROM stock_daily_alpha
    WHERE strategy_name IS NOT NULL AND ts_code IS NOT NULL AND trade_date IS NOT NULL AND isfinite(alpha_score)
    QUALIFY row_number() OVER (PARTITION BY strategy_name, symbol, trade_date ORDER BY row_id) = 1
)
SELECT
    strategy_name,
    trade_date,
    CAST(row_number() OVER (PARTITION BY strategy_name, trade_date ORDER BY score DESC, symbol) AS INTEGER) AS pick_rank,
    symbol,
    score
FROM scores
