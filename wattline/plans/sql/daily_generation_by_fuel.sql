-- Daily sum per fuel over all history and every non-null fuel.
SELECT period, fuel_type, CAST(COALESCE(SUM(value), 0) AS DOUBLE) AS value
FROM fuel_generation
WHERE period BETWEEN DATE '0001-01-01' AND DATE '9999-12-31' AND fuel_type IS NOT NULL
GROUP BY 1, 2
