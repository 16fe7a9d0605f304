-- uses: order_versions
SELECT midnight::DATE AS snapshot_date, status, count(*) AS order_count,
       sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS revenue
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) AS days(midnight)
JOIN order_versions ON start_at <= midnight AND coalesce(end_at, 'infinity') > midnight
GROUP BY midnight, status
