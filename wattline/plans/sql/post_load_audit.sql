-- The three advisory checks over the stored tables.
WITH c AS (
  SELECT 'fuel_generation' AS table_name, 'Value should be non-negative' AS check_name, COUNT(*) FILTER (WHERE value < 0) AS actual FROM fuel_generation
  UNION ALL SELECT 'fuel_generation', 'No NULLs in period', COUNT(*) FILTER (WHERE period IS NULL) FROM fuel_generation
  UNION ALL SELECT 'retail_sales', 'No NULLs in state_id', COUNT(*) FILTER (WHERE state_id IS NULL) FROM retail_sales
)
SELECT table_name, check_name, CASE WHEN actual = 0 THEN 'Passed' ELSE 'Failed' END AS status,
       CAST(actual AS BIGINT) AS actual, CAST(0 AS BIGINT) AS expected
FROM c
