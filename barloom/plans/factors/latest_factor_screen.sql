-- uses: factor_table
WITH latest AS (
    SELECT
        symbol,
        trade_date,
        round(coalesce(amplitude, 0) + coalesce(lower_shadow_ratio, 0), 6) AS score,
        coalesce(amplitude, 0) AS amplitude,
        coalesce(lower_shadow_ratio, 0) AS lower_shadow_ratio,
        coalesce(turnover, 0) AS turnover,
        coalesce(return_20d, 0) AS return_20d
    FROM factor_table
    WHERE trade_date = (SELECT max(trade_date) FROM stock_daily)
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, symbol) AS INTEGER) AS pick_rank, *
FROM latest
QUALIFY pick_rank <= 10
