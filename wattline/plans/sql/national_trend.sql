-- Daily national generation next to monthly national sales dated the same day.
WITH g AS (
  SELECT period, CAST(COALESCE(SUM(value), 0) AS DOUBLE) AS total_generation
  FROM fuel_generation WHERE period BETWEEN DATE '0001-01-01' AND DATE '9999-12-31' GROUP BY 1
), s AS (
  SELECT period, CAST(COALESCE(SUM(sales), 0) AS DOUBLE) AS total_sales
  FROM retail_sales WHERE period BETWEEN DATE '0001-01-01' AND DATE '9999-12-31' GROUP BY 1
)
SELECT g.period, total_generation, total_sales FROM g JOIN s ON g.period = s.period
