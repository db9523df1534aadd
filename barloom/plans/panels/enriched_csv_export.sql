-- uses: enriched_bars
SELECT trim(replace(replace(ts_code, '/', '_'), '\', '_'), ' ') AS symbol, * EXCLUDE (row_id, ts_code)
FROM enriched_bars
WHERE symbol <> ''
