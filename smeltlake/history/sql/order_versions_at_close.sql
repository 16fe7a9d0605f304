-- The order history as it was known when the fourth quarter began.
-- uses: priced_changes
WITH counting AS (
    SELECT * FROM priced_changes
    WHERE updated_at IS NOT NULL AND ingest_date < DATE '2024-10-01'
    QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY strength DESC, arrival_no DESC) = 1
)
SELECT *, updated_at AS start_at, lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS end_at
FROM counting
QUALIFY operation <> 'DELETE'
