-- uses: finite_reports
SELECT
    run_id,
    CAST(date_trunc('month', trade_date) AS DATE) AS month_start,
    count(*) AS sessions,
    count(*) - count(ret) AS missing_returns,
    product(1 + coalesce(ret, 0)) - 1 AS strategy_return,
    product(1 + coalesce(bench, 0)) - 1 AS bench_return,
    strategy_return - bench_return AS excess_return
FROM finite_reports
GROUP BY run_id, month_start
