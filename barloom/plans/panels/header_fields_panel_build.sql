WITH files AS (
    SELECT
        file_id,
        upper(trim(left(file_name, length(file_name) - 4), ' ')) AS symbol,
        string_split(replace(file_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM minute_files
    WHERE ends_with(file_name, '.csv')
),
split_lines AS (
    SELECT
        file_id,
        symbol,
        [lower(trim(cell, ' ')) FOR cell IN string_split(lines[1], ',')] AS header,
        generate_subscripts(lines, 1) AS line_no,
        string_split(unnest(lines), ',') AS cells
    FROM files
),
usable AS (
    SELECT *, TRY_CAST(replace(date_text, '/', '-') AS TIMESTAMP) AS bar_time
    FROM (SELECT *, trim(cells[list_position(header, 'date')], ' ') AS date_text FROM split_lines)
    WHERE line_no > 1 AND symbol <> '' AND bar_time IS NOT NULL
        AND regexp_full_match(date_text, '[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?')
),
calendar AS (
    SELECT bar_time, CAST(row_number() OVER (ORDER BY bar_time) - 1 AS INTEGER) AS slot_idx
    FROM (SELECT DISTINCT bar_time FROM usable)
),
series AS (
    SELECT symbol, field_name, bar_time, slot_idx, trim(cells[list_position(header, field_name)], ' ') AS cell
    FROM (SELECT symbol, min(bar_time) AS first_time, max(bar_time) AS last_time FROM usable GROUP BY symbol)
    JOIN (SELECT DISTINCT symbol, unnest(header) AS field_name FROM usable) USING (symbol)
    JOIN calendar ON bar_time BETWEEN first_time AND last_time
    LEFT JOIN (
        FROM usable QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY file_id, line_no) = 1
    ) USING (symbol, bar_time)
    WHERE field_name NOT IN ('', 'date', 'symbol')
)
SELECT
    * EXCLUDE (cell),
    CASE
        WHEN regexp_full_match(cell, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(cell AS DOUBLE))
        THEN TRY_CAST(cell AS DOUBLE)
    END AS field_value
FROM series
