-- uses: typed_customers
WITH counting AS (
    SELECT customer_id, ingest_timestamp AS start_at,
           struct_pack(signup_date, age, lifetime_value, country, email_masked, phone_masked) AS state
    FROM typed_customers
    QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY customer_id, ingest_timestamp)
), openings AS (
    SELECT * FROM counting QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY start_at)
)
SELECT customer_id, (row_number() OVER in_order)::INTEGER AS version_no,
       start_at, lead(start_at) OVER in_order AS end_at, state.*
FROM openings
WINDOW in_order AS (PARTITION BY customer_id ORDER BY start_at)
