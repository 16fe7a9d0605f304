-- The first day of each month from February 2024 to January 2025.
SELECT unnest(generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH))::DATE AS feature_date
