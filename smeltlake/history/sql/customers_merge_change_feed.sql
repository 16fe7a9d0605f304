-- uses: typed_customers
WITH commits AS (
    SELECT date_trunc('quarter', ingest_date)::DATE AS commit_quarter, customer_id,
           arg_min(struct_pack(signup_date, age, lifetime_value, country, email_masked, phone_masked), recency) AS state
    FROM typed_customers
    GROUP BY ALL
), changed AS (
    SELECT *, lag(state) OVER (PARTITION BY customer_id ORDER BY commit_quarter) AS was
    FROM commits
    QUALIFY state IS DISTINCT FROM was
)
SELECT commit_quarter, customer_id, if(was IS NULL, 'insert', 'update_postimage') AS change_type, state.* FROM changed
UNION ALL
SELECT commit_quarter, customer_id, 'update_preimage', was.* FROM changed WHERE was IS NOT NULL
