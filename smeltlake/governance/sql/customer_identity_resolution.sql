-- uses: raw_customers
WITH RECURSIVE contacts AS (
    SELECT customer_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM raw_customers
    UNION
    SELECT customer_id, nullif(regexp_extract(regexp_replace(phone, '[^0-9]', '', 'g'), '[0-9]{10}$'), '')
    FROM raw_customers
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM contacts a JOIN contacts b USING (contact)
), reachable(one, other) AS (
    SELECT * FROM links
    UNION
    SELECT reachable.one, links.other FROM reachable JOIN links ON reachable.other = links.one
)
SELECT one AS customer_id, min(other) AS master_id, count(*) AS group_size FROM reachable GROUP BY one
