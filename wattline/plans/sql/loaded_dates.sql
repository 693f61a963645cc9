-- Distinct logical dates per flow, whatever the run's state.
SELECT DISTINCT flow, TRY_CAST(split_part(execution_date, 'T', 1) AS DATE) AS logical_date
FROM runs
WHERE regexp_matches(split_part(execution_date, 'T', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  AND TRY_CAST(split_part(execution_date, 'T', 1) AS DATE) IS NOT NULL
