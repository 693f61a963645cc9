-- Monthly sales per non-null sector name over all states.
SELECT period, sector_name, CAST(COALESCE(SUM(sales), 0) AS DOUBLE) AS sales
FROM retail_sales
WHERE period BETWEEN DATE '0001-01-01' AND DATE '9999-12-31' AND sector_name IS NOT NULL
GROUP BY 1, 2
