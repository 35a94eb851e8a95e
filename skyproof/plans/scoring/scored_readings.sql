-- From `derived` and `bundles`: `scored`, every reading with every bundle's scores.
$reached_leaves,
expected_paths AS (
    SELECT
        m,
        if(m <= 2, m - 1, 2 * (ln(m - 1) + 5772156649e-10) - 2 * (m - 1) / m)
            AS expected_path
    FROM (SELECT n_samples AS m FROM forest_nodes UNION SELECT forest_sample FROM bundles)
),
leaf_sums AS (
    SELECT
        source, place, bundle_id,
        sum(leaf_value) AS margin,
        avg(depth + expected_path) AS mean_path
    FROM leaves LEFT JOIN expected_paths ON n_samples = m
    GROUP BY ALL
),
scored AS (
    SELECT
        arranged.*, bundle_id, decision_threshold, margin, mean_path,
        1 / (1 + exp(-margin)) AS proba,
        -pow(2, -mean_path / expected_path) AS anomaly,
        1 / (1 + exp(-(stack_intercept + stack_w_proba * proba + stack_w_anomaly * anomaly)))
            AS final_proba
    FROM leaf_sums
    JOIN arranged USING (source, place)
    JOIN bundles USING (bundle_id)
    JOIN expected_paths ON forest_sample = m
)
