-- uses: factor_table, daily_ranks
SELECT
    factor_name,
    list_min([fifth FOR fifth IN [1, 2, 3, 4, 5] IF fifth * value_count >= 5 * mean_rank]) AS quintile,
    count(*) AS sample_rows,
    count(label) AS labelled_rows,
    avg(label) AS mean_return,
    count(*) FILTER (label_max_ret > 0.04) / nullif(count(label_max_ret), 0) AS hit_rate
FROM daily_ranks JOIN factor_table USING (symbol, trade_date)
WHERE factor_name <> 'label'
GROUP BY factor_name, quintile
