-- The vendor's snapshots, with each raw_x also as the number x.
SELECT
    *,
    CAST(fetched_at AS DATE) AS trade_date,
    CASE
        WHEN regexp_full_match(COLUMNS('^raw_(.*)'), ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(trim(COLUMNS('^raw_(.*)'), ' ') AS DOUBLE))
        THEN TRY_CAST(trim(COLUMNS('^raw_(.*)'), ' ') AS DOUBLE)
    END AS '\1'
FROM vendor_snapshots
