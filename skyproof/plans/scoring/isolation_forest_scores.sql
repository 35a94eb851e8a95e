WITH $new_readings, $features_by_receiver, $newest_bundle, $scored_readings
SELECT row_id, mean_path, anomaly FROM scored
