-- One row per day with a column per listed fuel code: the day's sum, NULL when the fuel is absent.
SELECT period,
       CASE WHEN COUNT(*) FILTER (WHERE fuel_type = 'BAT') > 0 THEN CAST(COALESCE(SUM(value) FILTER (WHERE fuel_type = 'BAT'), 0) AS DOUBLE) END AS "BAT",
       CASE WHEN COUNT(*) FILTER (WHERE fuel_type = 'BIO') > 0 THEN CAST(COALESCE(SUM(value) FILTER (WHERE fuel_type = 'BIO'), 0) AS DOUBLE) END AS "BIO",
       CASE WHEN COUNT(*) FILTER (WHERE fuel_type = 'COL') > 0 THEN CAST(COALESCE(SUM(value) FILTER (WHERE fuel_type = 'COL'), 0) AS DOUBLE) END AS "COL",
       CASE WHEN COUNT(*) FILTER (WHERE fuel_type = 'GEO') > 0 THEN CAST(COALESCE(SUM(value) FILTER (WHERE fuel_type = 'GEO'), 0) AS DOUBLE) END AS "GEO",
       CASE WHEN COUNT(*) FILTER (WHERE fuel_type = 'NG') > 0 THEN CAST(COALESCE(SUM(value) FILTER (WHERE fuel_type = 'NG'), 0) AS DOUBLE) END AS "NG",
       CASE WHEN COUNT(*) FILTER (WHERE fuel_type = 'NUC') > 0 THEN CAST(COALESCE(SUM(value) FILTER (WHERE fuel_type = 'NUC'), 0) AS DOUBLE) END AS "NUC",
       CASE WHEN COUNT(*) FILTER (WHERE fuel_type = 'OIL') > 0 THEN CAST(COALESCE(SUM(value) FILTER (WHERE fuel_type = 'OIL'), 0) AS DOUBLE) END AS "OIL",
       CASE WHEN COUNT(*) FILTER (WHERE fuel_type = 'OTH') > 0 THEN CAST(COALESCE(SUM(value) FILTER (WHERE fuel_type = 'OTH'), 0) AS DOUBLE) END AS "OTH",
       CASE WHEN COUNT(*) FILTER (WHERE fuel_type = 'PS') > 0 THEN CAST(COALESCE(SUM(value) FILTER (WHERE fuel_type = 'PS'), 0) AS DOUBLE) END AS "PS",
       CASE WHEN COUNT(*) FILTER (WHERE fuel_type = 'SNB') > 0 THEN CAST(COALESCE(SUM(value) FILTER (WHERE fuel_type = 'SNB'), 0) AS DOUBLE) END AS "SNB",
       CASE WHEN COUNT(*) FILTER (WHERE fuel_type = 'SUN') > 0 THEN CAST(COALESCE(SUM(value) FILTER (WHERE fuel_type = 'SUN'), 0) AS DOUBLE) END AS "SUN",
       CASE WHEN COUNT(*) FILTER (WHERE fuel_type = 'UNK') > 0 THEN CAST(COALESCE(SUM(value) FILTER (WHERE fuel_type = 'UNK'), 0) AS DOUBLE) END AS "UNK",
       CASE WHEN COUNT(*) FILTER (WHERE fuel_type = 'WAT') > 0 THEN CAST(COALESCE(SUM(value) FILTER (WHERE fuel_type = 'WAT'), 0) AS DOUBLE) END AS "WAT",
       CASE WHEN COUNT(*) FILTER (WHERE fuel_type = 'WND') > 0 THEN CAST(COALESCE(SUM(value) FILTER (WHERE fuel_type = 'WND'), 0) AS DOUBLE) END AS "WND"
FROM fuel_generation
WHERE period BETWEEN DATE '0001-01-01' AND DATE '9999-12-31' AND fuel_type IN ('BAT', 'BIO', 'COL', 'GEO', 'NG', 'NUC', 'OIL', 'OTH', 'PS', 'SNB', 'SUN', 'UNK', 'WAT', 'WND')
GROUP BY period
