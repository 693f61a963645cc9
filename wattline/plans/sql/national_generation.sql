-- Daily total over every respondent, fuel and time zone.
SELECT period, CAST(COALESCE(SUM(value), 0) AS DOUBLE) AS total_generation
FROM fuel_generation
WHERE period BETWEEN DATE '0001-01-01' AND DATE '9999-12-31'
GROUP BY 1
