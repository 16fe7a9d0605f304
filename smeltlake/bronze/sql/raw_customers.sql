-- The bronze customers table.
-- uses: checked_customers
SELECT * EXCLUDE (valid_customer_id, valid_email_format)
FROM checked_customers
WHERE valid_customer_id AND valid_email_format
