WITH $new_readings, $features_by_receiver, $newest_bundle, $scored_readings
SELECT
    row_id, receiver_id,
    coalesce(time_step, 0) AS time_step,
    proba, anomaly, final_proba,
    (final_proba > decision_threshold)::INT AS flagged
FROM scored
