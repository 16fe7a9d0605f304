-- uses: typed_customers
WITH winners AS (
    SELECT t.*, split_part(email, '@', 1) AS mailbox, split_part(email, '@', 2) AS domain,
           regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM typed_customers t JOIN raw_customers USING (arrival_no)
    WHERE recency = 1
)
SELECT customer_id, signup_date, age, lifetime_value, country,
       if(length(mailbox) >= 3, mailbox[:2], '') || '***@' || domain AS email_masked,
       'XXXXXX' || if(length(digits) < 10, '', right(digits, 4)) AS phone_masked,
       length(mailbox) < 3 AS email_was_exposed,
       coalesce(len(regexp_extract_all(winners.phone_masked, '[0-9]')) > 4, false) AS phone_was_exposed
FROM winners
