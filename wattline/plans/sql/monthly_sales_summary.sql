-- Monthly sums per state and sector name; the price ratio uses exact integer division on the
-- sums scaled to whole units of 1e-5, rounded once to 4 places, ties away from zero.
WITH sums AS (
  SELECT period, state_desc, sector_name,
         CAST(SUM(customers) AS BIGINT) AS total_customers,
         CAST(SUM(revenue) AS DECIMAL(28,5)) AS total_revenue,
         CAST(SUM(sales) AS DECIMAL(28,5)) AS total_sales_mwh
  FROM retail_sales
  GROUP BY 1, 2, 3
), scaled AS (
  SELECT *, CAST(total_revenue * 100000 AS HUGEINT) AS a, CAST(total_sales_mwh * 100000 AS HUGEINT) AS b
  FROM sums
)
SELECT period, state_desc, sector_name, total_customers, total_revenue, total_sales_mwh,
       CASE WHEN b IS NULL OR b = 0 THEN NULL
            ELSE CAST(CAST(sign(a) * sign(b) * ((abs(a) * 20000 + abs(b)) // (2 * abs(b))) AS DECIMAL(25,0)) * 0.0001 AS DECIMAL(25,4))
       END AS avg_price_per_mwh
FROM scaled
