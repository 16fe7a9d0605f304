-- uses: ml_training_set
WITH filled AS (
    SELECT customer_id, label,
           coalesce(COLUMNS(* EXCLUDE (customer_id, label))::DOUBLE,
                    median(COLUMNS(* EXCLUDE (customer_id, label))::DOUBLE) OVER (), 0)
    FROM ml_training_set
)
SELECT customer_id,
       coalesce((COLUMNS(* EXCLUDE (customer_id, label)) - avg(COLUMNS(* EXCLUDE (customer_id, label))) OVER ())
                / nullif(stddev_pop(COLUMNS(* EXCLUDE (customer_id, label))) OVER (), 0), 0),
       label
FROM filled
