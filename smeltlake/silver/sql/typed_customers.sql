-- Every bronze customer row with its typed and masked attributes; `recency` is 1 for a customer's latest.
-- uses: raw_customers
SELECT customer_id,
       CASE WHEN regexp_full_match(r.signup_date,
                ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)? *')
            THEN try_cast(trim(r.signup_date)[:10] AS DATE) END AS signup_date,
       try_cast(regexp_extract(r.age, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INTEGER) AS age,
       CASE WHEN regexp_full_match(r.lifetime_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(r.lifetime_value AS DOUBLE) END AS lifetime_value,
       country,
       CASE WHEN length(split_part(email, '@', 1)) < 2 THEN email
            ELSE email[:2] || '***@' || split_part(email, '@', 2) END AS email_masked,
       regexp_replace(phone, '[0-9]{6}([0-9]{4})', 'XXXXXX\1', 'g') AS phone_masked,
       ingest_timestamp, ingest_date, source_file, arrival_no,
       row_number() OVER (PARTITION BY customer_id ORDER BY ingest_timestamp DESC, arrival_no DESC) AS recency
FROM raw_customers r
