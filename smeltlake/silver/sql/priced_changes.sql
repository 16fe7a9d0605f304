-- Every bronze order change with its exact price and revenue, and the strength of its operation in a tie.
-- uses: raw_cdc_orders
SELECT *, created_at::DATE AS order_date,
       CASE WHEN regexp_full_match(unit_price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(unit_price) AS DECIMAL(24, 8)) END AS price,
       quantity * price AS amount,
       list_position(['INSERT', 'UPDATE', 'DELETE'], operation) AS strength
FROM raw_cdc_orders
