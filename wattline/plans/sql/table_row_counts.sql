-- Row count of each input table.
SELECT 'landings' AS table_name, COUNT(*) AS row_count FROM landings
UNION ALL SELECT 'fuel_records', COUNT(*) FROM fuel_records
UNION ALL SELECT 'retail_records', COUNT(*) FROM retail_records
UNION ALL SELECT 'runs', COUNT(*) FROM runs
UNION ALL SELECT 'fuel_generation', COUNT(*) FROM fuel_generation
UNION ALL SELECT 'retail_sales', COUNT(*) FROM retail_sales
