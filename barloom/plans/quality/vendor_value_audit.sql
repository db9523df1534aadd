WITH audited AS (
    SELECT 'vendor_history' AS source_table, unnest([
        'raw_open', 'raw_close', 'raw_high', 'raw_low', 'raw_vol', 'raw_amount', 'raw_pct_chg',
        'raw_change', 'raw_turnover_rate'
    ]) AS column_name
    UNION ALL
    SELECT 'vendor_snapshots' AS source_table, unnest([
        'raw_close', 'raw_pct_chg', 'raw_change', 'raw_vol', 'raw_amount', 'raw_high', 'raw_low',
        'raw_open', 'raw_pre_close', 'raw_turnover_rate'
    ]) AS column_name
    UNION ALL
    SELECT 'vendor_index' AS source_table, unnest([
        'raw_open', 'raw_high', 'raw_low', 'raw_close', 'raw_volume'
    ]) AS column_name
),
cells AS (
    SELECT 'vendor_history' AS source_table, column_name, cell
    FROM vendor_history UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^raw_')))
    UNION ALL
    SELECT 'vendor_snapshots' AS source_table, column_name, cell
    FROM vendor_snapshots UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^raw_')))
    UNION ALL
    SELECT 'vendor_index' AS source_table, column_name, cell
    FROM vendor_index UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^raw_')))
),
parsed AS (
    SELECT
        *,
        true AS is_row,
        CASE
            WHEN regexp_full_match(cell, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(TRY_CAST(trim(cell, ' ') AS DOUBLE))
            THEN TRY_CAST(trim(cell, ' ') AS DOUBLE)
        END AS number
    FROM cells
)
SELECT
    source_table,
    column_name,
    count(is_row) AS total_rows,
    count(is_row) FILTER (cell IS NULL) AS null_values,
    count(cell) FILTER (number IS NULL) AS junk_values,
    count(number) AS number_values,
    count(*) FILTER (number = 0) AS zero_values,
    count(*) FILTER (number < 0) AS negative_values
FROM audited LEFT JOIN parsed USING (source_table, column_name)
GROUP BY source_table, column_name
