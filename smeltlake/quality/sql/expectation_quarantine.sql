-- uses: checked_records
SELECT * FROM checked_records WHERE failed_rules <> ''
