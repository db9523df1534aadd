-- The codes of the latest snapshot.
SELECT DISTINCT raw_code AS ts_code
FROM vendor_snapshots
WHERE raw_code IS NOT NULL AND fetched_at = (SELECT max(fetched_at) FROM vendor_snapshots)
