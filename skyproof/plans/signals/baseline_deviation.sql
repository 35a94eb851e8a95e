WITH baselines AS ($receiver_baselines), $new_readings,
standardised AS (
    SELECT
        *,
        (cn0 - cn0_mean) / (cn0_std + 1e-9) AS strength,
        ((ec - lc) / (ec + lc + 1e-9) - distortion_mean) / (distortion_std + 1e-9) AS distortion
    FROM readings LEFT JOIN baselines USING (receiver_id)
    WHERE prn > 0
)
SELECT
    row_id, receiver_id,
    start_step IS NOT NULL AS calibrated,
    if(isfinite(strength), strength, NULL) AS cn0_baseline_z,
    if(isfinite(distortion), distortion, NULL) AS distortion_baseline_z
FROM standardised
