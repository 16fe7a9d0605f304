-- uses: typed_customers
SELECT * EXCLUDE (arrival_no, recency) FROM typed_customers WHERE recency = 1
