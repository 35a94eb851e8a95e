WITH $new_readings, $features_by_receiver, $newest_bundle, $scored_readings
SELECT row_id, margin, proba FROM scored
