WITH $training_readings, $features_by_receiver, bundles AS (FROM model_bundles), $scored_readings,
steps AS (
    SELECT bundle_id, max(final_proba) AS proba, max(coalesce(spoofed, 0)) AS spoofed
    FROM scored
    GROUP BY bundle_id, receiver_id, coalesce(time_step, 0)
)
SELECT bundle_id, $outcomes
FROM (SELECT bundle_id, decision_threshold AS threshold FROM bundles)
LEFT JOIN steps USING (bundle_id)
GROUP BY bundle_id
