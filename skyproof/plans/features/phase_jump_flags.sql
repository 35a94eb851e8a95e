WITH fitted AS ($phase_threshold), $new_readings, $features_by_receiver
SELECT $zero_filled
FROM (
    SELECT row_id, phase_delta_abs, $phase_jump AS phase_jump_flag
    FROM (SELECT *, (SELECT phase_limit FROM fitted) AS phase_limit FROM derived)
)
