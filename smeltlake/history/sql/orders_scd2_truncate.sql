-- uses: order_versions, checked_changes
WITH truncates AS (
    SELECT updated_at AS emptied_at FROM checked_changes WHERE operation = 'TRUNCATE' AND updated_at IS NOT NULL
), cut AS (
    SELECT *, (SELECT min(emptied_at) FROM truncates
               WHERE emptied_at > start_at AND emptied_at < coalesce(end_at, 'infinity')) AS cut_at
    FROM order_versions
    WHERE start_at NOT IN (SELECT emptied_at FROM truncates)
)
SELECT order_id, start_at, coalesce(cut_at, end_at) AS end_at,
       CASE WHEN cut_at IS NOT NULL THEN 'truncate' WHEN closer = 'DELETE' THEN 'delete'
            WHEN closer IS NOT NULL THEN 'change' END AS closed_by,
       customer_id, product_id, quantity, unit_price, status, created_at
FROM cut
