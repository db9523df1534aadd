WITH files AS (
    SELECT *, string_split(replace(file_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM bar_files
    WHERE ends_with(file_name, '.csv')
),
split_lines AS (
    SELECT
        file_id,
        folder,
        file_name,
        [trim(cell, ' ') FOR cell IN string_split(lines[1], ',')] AS header,
        generate_subscripts(lines, 1) AS line_no,
        string_split(unnest(lines), ',') AS cells
    FROM files
),
named AS (
    SELECT
        file_id,
        CAST(line_no AS INTEGER) AS line_no,
        folder,
        CASE
            WHEN folder = 'daily' AND list_contains(header, 'symbol') THEN cells[list_position(header, 'symbol')]
            ELSE left(file_name, length(file_name) - 4)
        END AS code,
        cells[list_position(header, 'date')] AS date_text,
        cells[list_position(header, 'open')] AS raw_open,
        cells[list_position(header, 'close')] AS raw_close,
        cells[list_position(header, 'high')] AS raw_high,
        cells[list_position(header, 'low')] AS raw_low,
        cells[list_position(header, 'volume')] AS raw_volume,
        cells[list_position(header, 'amount')] AS raw_amount,
        cells[list_position(header, 'factor')] AS raw_factor,
        cells[list_position(header, 'turnover')] AS raw_turnover,
        cells[list_position(header, 'sentiment')] AS raw_sentiment,
        cells[list_position(header, 'sector_score')] AS raw_sector_score,
        cells[list_position(header, 'total_score')] AS raw_total_score
    FROM split_lines
    WHERE line_no > 1
)
SELECT
    file_id,
    line_no,
    folder,
    upper(trim(code, ' ')) AS symbol,
    CASE WHEN regexp_full_match(date_text, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') THEN TRY_CAST(trim(date_text, ' ') AS DATE) END AS trade_date,
    CASE
        WHEN regexp_full_match(COLUMNS('^raw_(.*)'), ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(trim(COLUMNS('^raw_(.*)'), ' ') AS DOUBLE))
        THEN TRY_CAST(trim(COLUMNS('^raw_(.*)'), ' ') AS DOUBLE)
    END AS '\1'
FROM named
WHERE symbol <> '' AND trade_date IS NOT NULL
