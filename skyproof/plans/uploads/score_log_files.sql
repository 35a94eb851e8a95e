WITH arranged AS (
    SELECT *, file_id AS source, 0 AS leading_clock, line_no AS place FROM ($ingest_log_files)
),
$derived_features, $newest_bundle, $scored_readings
SELECT
    file_id,
    coalesce(time_step, 0) AS time_step,
    count(*) AS n_rows,
    max(final_proba) AS confidence,
    bool_or(final_proba > decision_threshold)::INT AS spoofed
FROM scored
GROUP BY 1, 2
