-- uses: history_bars
SELECT * EXCLUDE (row_id) FROM history_bars
