-- Monthly total of non-null sales over every state and sector, repeats included.
SELECT period, CAST(COALESCE(SUM(sales), 0) AS DOUBLE) AS total_sales
FROM retail_sales
WHERE period BETWEEN DATE '0001-01-01' AND DATE '9999-12-31'
GROUP BY 1
