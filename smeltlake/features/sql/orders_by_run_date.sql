-- The current orders as they were known on each monthly run date.
-- uses: monthly_run_dates, priced_changes
SELECT *
FROM monthly_run_dates JOIN priced_changes ON ingest_date < feature_date
WHERE updated_at IS NOT NULL
QUALIFY operation <> 'DELETE' AND 1 = row_number() OVER (
    PARTITION BY feature_date, order_id ORDER BY updated_at DESC, strength DESC, arrival_no DESC)
