-- uses: aligned_panel
SELECT
    symbol,
    field_name,
    min(date_idx) AS start_idx,
    list(TRY_CAST(field_value AS FLOAT) ORDER BY date_idx) AS series_values
FROM aligned_panel
UNPIVOT INCLUDE NULLS (field_value FOR field_name IN (open, high, low, close, volume, amount, turnover))
GROUP BY symbol, field_name
