WITH training AS (
    SELECT row_id, spoofed, $signal_names, $feature_names
    FROM ($build_feature_tables)
    WHERE data_set = 'train'
    -- A row of nulls keeps every pair in the result even without readings.
    UNION ALL BY NAME
    SELECT NULL AS row_id
),
variables AS (
    SELECT * FROM training UNPIVOT INCLUDE NULLS (value FOR feature IN (* EXCLUDE (row_id)))
)
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)
        AS correlation
FROM variables a JOIN variables b
    ON a.row_id IS NOT DISTINCT FROM b.row_id AND a.feature < b.feature
GROUP BY 1, 2
