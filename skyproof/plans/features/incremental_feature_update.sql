WITH $new_readings, $features_by_receiver,
flagged AS (
    SELECT *, $phase_jump AS phase_jump_flag
    FROM (
        SELECT *, (SELECT arg_max(phase_limit, bundle_id) FROM model_bundles) AS phase_limit
        FROM derived
    )
),
finished AS (SELECT $zero_filled FROM (SELECT row_id, $feature_names FROM flagged))
SELECT row_id, receiver_id, $arrival_day AS arrival_day, $feature_names
FROM finished JOIN readings USING (row_id)
