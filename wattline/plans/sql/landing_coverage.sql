-- Landings, successful landings and distinct records per feed, region group and requested start.
WITH recs AS (
  SELECT 'daily_fuel' AS feed, batch_key, COUNT(DISTINCT pos) AS n FROM fuel_records GROUP BY batch_key
  UNION ALL
  SELECT 'monthly_retail', batch_key, COUNT(DISTINCT pos) FROM retail_records GROUP BY batch_key
)
SELECT l.feed, l.shard, l.req_start, COUNT(*) AS landings,
       COUNT(*) FILTER (WHERE l.http_status = 200) AS ok_landings,
       CAST(COALESCE(SUM(r.n), 0) AS BIGINT) AS records
FROM landings l LEFT JOIN recs r ON r.feed = l.feed AND r.batch_key = l.batch_key
GROUP BY 1, 2, 3
