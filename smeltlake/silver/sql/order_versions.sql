-- Every version of every order, with the operation that closed it.
-- uses: priced_changes
WITH counting AS (
    SELECT * FROM priced_changes
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY strength DESC, arrival_no DESC) = 1
)
SELECT *, updated_at AS start_at, lead(updated_at) OVER in_order AS end_at, lead(operation) OVER in_order AS closer
FROM counting
WINDOW in_order AS (PARTITION BY order_id ORDER BY updated_at)
QUALIFY operation <> 'DELETE'
