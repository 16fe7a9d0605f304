-- The bronze events table.
-- uses: checked_events
SELECT * EXCLUDE (valid_event_id, valid_timestamp) FROM checked_events WHERE valid_event_id AND valid_timestamp
