-- The vendor's histories, with each raw_x also as the number x.
SELECT
    *,
    CASE WHEN regexp_full_match(raw_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') THEN TRY_CAST(trim(raw_date, ' ') AS DATE) END AS trade_date,
    CASE
        WHEN regexp_full_match(COLUMNS('^raw_(.*)'), ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(trim(COLUMNS('^raw_(.*)'), ' ') AS DOUBLE))
        THEN TRY_CAST(trim(COLUMNS('^raw_(.*)'), ' ') AS DOUBLE)
    END AS '\1'
FROM vendor_history
