-- The open version of every order, with its exact price and revenue.
-- uses: order_versions
SELECT * FROM order_versions WHERE end_at IS NULL
