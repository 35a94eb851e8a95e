-- From `derived` and `bundles`: `leaves`, where every reading ends up in every tree.
$input_vectors,
nodes AS (
    SELECT *, true AS boosted FROM boost_nodes
    UNION ALL BY NAME
    SELECT *, false AS boosted FROM forest_nodes
),
-- Every node with its depth, and with its position in a list of its tree that starts at the root.
listed_nodes AS (
    WITH RECURSIVE levels AS (
        SELECT bundle_id, boosted, tree_no, node_no, 0 AS depth FROM nodes WHERE node_no = 0
        UNION ALL
        SELECT bundle_id, boosted, tree_no, unnest([left_no, right_no]), depth + 1
        FROM levels JOIN nodes USING (bundle_id, boosted, tree_no, node_no)
        WHERE left_no <> -1
    )
    SELECT
        *,
        row_number() OVER (PARTITION BY bundle_id, boosted, tree_no ORDER BY depth, node_no) AS pos
    FROM levels JOIN nodes USING (bundle_id, boosted, tree_no, node_no)
),
node_lists AS (
    SELECT
        bundle_id, boosted, tree_no,
        range(max(depth)) AS descents,
        list(node_no ORDER BY pos) AS numbers,
        list(feature_no + 1 ORDER BY pos) AS tested,
        list(split_value ORDER BY pos) AS limits,
        list(left_no ORDER BY pos) AS lefts,
        list(right_no ORDER BY pos) AS rights
    FROM listed_nodes
    GROUP BY bundle_id, boosted, tree_no
),
trees AS MATERIALIZED (
    SELECT * REPLACE (
        list_transform(lefts, lambda child: list_position(numbers, child)) AS lefts,
        list_transform(rights, lambda child: list_position(numbers, child)) AS rights
    )
    FROM node_lists
),
walks AS (
    SELECT
        source, place, bundle_id, boosted, tree_no,
        list_reduce(
            descents,
            lambda here, _: coalesce(
                if(inputs[tested[here]] <= limits[here], lefts[here], rights[here]), here
            ),
            1::BIGINT
        ) AS pos
    FROM vectors JOIN trees USING (bundle_id)
),
leaves AS (
    SELECT source, place, bundle_id, boosted, tree_no, depth, leaf_value, n_samples
    FROM walks JOIN listed_nodes USING (bundle_id, boosted, tree_no, pos)
)
