-- The first line of each symbol and date within each folder.
-- uses: bar_files_read
SELECT * EXCLUDE (file_id, line_no)
FROM bar_files_read
QUALIFY row_number() OVER (PARTITION BY folder, symbol, trade_date ORDER BY file_id, line_no) = 1
