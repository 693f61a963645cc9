-- Exact monthly generation per fuel type over every stored row.
SELECT fuel_type,
       CAST(date_trunc('month', period) AS DATE) AS month,
       CAST(SUM(value) AS DECIMAL(28,5)) AS total_generation_mwh
FROM fuel_generation
GROUP BY 1, 2
