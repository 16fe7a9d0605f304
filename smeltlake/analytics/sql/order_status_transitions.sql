-- uses: order_versions
WITH marked AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER in_order
              OR start_at IS DISTINCT FROM lag(end_at) OVER in_order AS begins_stay
    FROM order_versions
    WINDOW in_order AS (PARTITION BY order_id ORDER BY start_at)
), stays AS (
    SELECT order_id, status, min(start_at) AS start_at, max(coalesce(end_at, 'infinity')) AS end_at
    FROM (SELECT *, sum(begins_stay::INTEGER) OVER (PARTITION BY order_id ORDER BY start_at) AS stay_no FROM marked)
    GROUP BY order_id, status, stay_no
), moves AS (
    SELECT a.order_id, a.status AS from_status, b.status AS to_status,
           (epoch_us(b.start_at) - epoch_us(a.start_at)) / 3600e6 AS hours
    FROM stays a JOIN stays b ON a.order_id = b.order_id AND a.end_at = b.start_at
)
SELECT from_status, to_status, count(*) AS transition_count, count(DISTINCT order_id) AS order_count,
       avg(hours) AS avg_hours, median(hours) AS median_hours, max(hours) AS max_hours
FROM moves
GROUP BY from_status, to_status
