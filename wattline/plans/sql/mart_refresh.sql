-- Rows of each rebuilt mart: one per group of its grouping columns.
SELECT 'total_generation_by_fuel' AS mart_name, COUNT(*) AS rows_written
FROM (SELECT DISTINCT fuel_type, date_trunc('month', period) FROM fuel_generation)
UNION ALL
SELECT 'monthly_sales_summary', COUNT(*)
FROM (SELECT DISTINCT period, state_desc, sector_name FROM retail_sales)
