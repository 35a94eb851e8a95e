WITH $new_readings, $features_by_receiver, bundles AS (FROM model_bundles), $scored_readings
SELECT
    bundle_id,
    len(feature_names)::INT AS n_inputs,
    (SELECT max(tree_no) FROM boost_nodes WHERE bundle_id = bundles.bundle_id) AS n_boost_trees,
    (SELECT max(tree_no) FROM forest_nodes WHERE bundle_id = bundles.bundle_id) AS n_forest_trees,
    phase_limit, decision_threshold,
    coalesce(n_scored, 0) AS n_rows,
    mean_final_proba,
    0::BIGINT AS n_changed
FROM bundles LEFT JOIN (
    SELECT bundle_id, count(*) AS n_scored, avg(final_proba) AS mean_final_proba
    FROM scored
    GROUP BY bundle_id
) USING (bundle_id)
