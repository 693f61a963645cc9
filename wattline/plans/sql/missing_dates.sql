-- Days of the ingest flows' run span with no counting run, by brute force over flows and days.
WITH dated AS (
  SELECT flow, state, TRY_CAST(split_part(execution_date, 'T', 1) AS DATE) AS logical_date
  FROM runs
  WHERE flow LIKE 'ingest\_%' ESCAPE '\'
    AND regexp_matches(split_part(execution_date, 'T', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
), span AS (SELECT MIN(logical_date) AS lo, MAX(logical_date) AS hi FROM dated),
days AS (SELECT CAST(d AS DATE) AS logical_date FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS t(d)),
flows AS (SELECT DISTINCT flow FROM runs WHERE flow LIKE 'ingest\_%' ESCAPE '\'),
missing AS (
  SELECT flow, logical_date FROM flows, days
  EXCEPT
  SELECT flow, logical_date FROM dated WHERE logical_date IS NOT NULL 
)
SELECT flow, logical_date, CAST(logical_date - INTERVAL 1 DAY AS DATE) AS target_date FROM missing
