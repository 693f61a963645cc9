-- Stored sales rows of the whole history, repeats kept.
SELECT * FROM retail_sales WHERE period BETWEEN DATE '0001-01-01' AND DATE '9999-12-31'
