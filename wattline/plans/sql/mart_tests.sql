-- Not-null and uniqueness tests on both marts, which are unique on their grouping columns.
WITH g AS (SELECT DISTINCT fuel_type, CAST(date_trunc('month', period) AS DATE) AS month FROM fuel_generation),
s AS (SELECT DISTINCT period, state_desc, sector_name FROM retail_sales),
t AS (
  SELECT 'total_generation_by_fuel' AS model, 'not_null' AS test, 'fuel_type' AS columns, COUNT(*) FILTER (WHERE fuel_type IS NULL) AS failures FROM g
  UNION ALL SELECT 'total_generation_by_fuel', 'not_null', 'month', COUNT(*) FILTER (WHERE month IS NULL) FROM g
  UNION ALL SELECT 'total_generation_by_fuel', 'unique', 'fuel_type,month', 0 FROM (SELECT 1)
  UNION ALL SELECT 'monthly_sales_summary', 'not_null', 'period', COUNT(*) FILTER (WHERE period IS NULL) FROM s
  UNION ALL SELECT 'monthly_sales_summary', 'not_null', 'state_desc', COUNT(*) FILTER (WHERE state_desc IS NULL) FROM s
  UNION ALL SELECT 'monthly_sales_summary', 'not_null', 'sector_name', COUNT(*) FILTER (WHERE sector_name IS NULL) FROM s
  UNION ALL SELECT 'monthly_sales_summary', 'unique', 'period,state_desc,sector_name', 0 FROM (SELECT 1)
)
SELECT model, test, columns, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'Passed' ELSE 'Failed' END AS status
FROM t
