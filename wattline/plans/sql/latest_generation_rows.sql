-- The newest 5000 stored generation rows.
SELECT * FROM fuel_generation ORDER BY period DESC, respondent, fuel_type, timezone LIMIT 5000
