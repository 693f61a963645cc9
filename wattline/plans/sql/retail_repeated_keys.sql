-- Sales keys held by two or more stored rows, with the number of distinct full rows.
WITH full_rows AS (SELECT *, COUNT(*) AS n FROM retail_sales GROUP BY ALL)
SELECT period, state_id, sector_id, CAST(SUM(n) AS BIGINT) AS copies, COUNT(*) AS versions
FROM full_rows GROUP BY 1, 2, 3 HAVING SUM(n) >= 2
