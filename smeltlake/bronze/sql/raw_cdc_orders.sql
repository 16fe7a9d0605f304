-- The bronze change log.
-- uses: checked_changes
SELECT * EXCLUDE (valid_operation, valid_order_id) FROM checked_changes WHERE valid_operation AND valid_order_id
