-- Runs per flow and run type by outcome, and the duration in whole seconds of finished runs.
SELECT flow, run_type,
       COUNT(*) AS runs,
       COUNT(*) FILTER (WHERE state = 'success') AS succeeded,
       COUNT(*) FILTER (WHERE state = 'failed') AS failed,
       COUNT(*) FILTER (WHERE end_ts IS NULL) AS unfinished,
       MAX(CASE WHEN end_ts IS NOT NULL THEN date_diff('second', start_ts, end_ts) END) AS max_duration_s,
       AVG(CASE WHEN end_ts IS NOT NULL THEN CAST(date_diff('second', start_ts, end_ts) AS DOUBLE) END) AS avg_duration_s
FROM runs
GROUP BY flow, run_type
