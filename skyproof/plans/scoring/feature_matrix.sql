WITH $new_readings, $features_by_receiver, $newest_bundle, $input_vectors
SELECT place AS row_id, inputs FROM vectors
