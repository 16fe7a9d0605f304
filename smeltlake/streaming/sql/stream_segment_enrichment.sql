-- uses: silver_stream_events, gold_customer_360
SELECT partition_key, sequence_number, arrival_timestamp, user_id, action, customer_id IS NOT NULL AS is_known,
       country, customer_segment, is_churned, coalesce(is_churned AND action = 'purchase', false) AS is_win_back
FROM silver_stream_events LEFT JOIN gold_customer_360 ON customer_id = user_id
