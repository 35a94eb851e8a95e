WITH inputs AS (
    SELECT
        bundle_id,
        unnest(feature_names) AS feature,
        generate_subscripts(feature_names, 1) - 1 AS feature_no
    FROM model_bundles
),
counted AS (
    SELECT bundle_id, feature, count(node_id) AS importance
    FROM inputs LEFT JOIN boost_nodes USING (bundle_id, feature_no)
    GROUP BY ALL
)
SELECT
    bundle_id,
    (row_number() OVER (PARTITION BY bundle_id ORDER BY importance DESC, feature))::INT AS rank_no,
    feature, importance
FROM counted
QUALIFY rank_no <= 30
