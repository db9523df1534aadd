-- Return, net asset value and peak of every run's two series.
-- uses: finite_reports
SELECT *, max(nav) OVER (PARTITION BY run_id, series ORDER BY trade_date) AS peak
FROM (
    SELECT *, product(1 + coalesce(ret, 0)) OVER (PARTITION BY run_id, series ORDER BY trade_date) AS nav
    FROM (
        SELECT run_id, 'strategy' AS series, trade_date, ret, bench FROM finite_reports
        UNION ALL
        SELECT run_id, 'benchmark', trade_date, bench, bench FROM finite_reports
    )
)
