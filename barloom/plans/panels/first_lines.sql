-- The first landed line of each symbol and date, in whichever folder.
-- uses: bar_files_read
SELECT * EXCLUDE (file_id, line_no, folder)
FROM bar_files_read
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY file_id, line_no) = 1
