-- The recorded reports, with non-finite returns as null.
SELECT
    run_id,
    trade_date,
    CASE WHEN isfinite(ret) THEN ret END AS ret,
    CASE WHEN isfinite(bench) THEN bench END AS bench
FROM backtest_reports
