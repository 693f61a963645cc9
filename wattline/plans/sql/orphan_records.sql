-- Record batches with no landing row, with their distinct positions.
SELECT 'fuel_records' AS source_table, batch_key, COUNT(DISTINCT pos) AS records
FROM fuel_records WHERE batch_key NOT IN (SELECT batch_key FROM landings) GROUP BY batch_key
UNION ALL
SELECT 'retail_records', batch_key, COUNT(DISTINCT pos)
FROM retail_records WHERE batch_key NOT IN (SELECT batch_key FROM landings) GROUP BY batch_key
