-- Every respondent and day of the stored span with no row, by brute force over the grid.
WITH span AS (SELECT MIN(period) AS lo, MAX(period) AS hi FROM fuel_generation),
days AS (SELECT CAST(d AS DATE) AS period FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS t(d)),
who AS (SELECT DISTINCT respondent FROM fuel_generation)
SELECT respondent, period FROM who, days
EXCEPT
SELECT respondent, period FROM fuel_generation
