-- The first five state names in code point order, ranked.
SELECT state_desc, CAST(row_number() OVER (ORDER BY state_desc) AS INTEGER) AS rank
FROM (SELECT DISTINCT state_desc FROM retail_sales
      WHERE period BETWEEN DATE '0001-01-01' AND DATE '9999-12-31' AND state_desc IS NOT NULL
      ORDER BY state_desc LIMIT 5)
