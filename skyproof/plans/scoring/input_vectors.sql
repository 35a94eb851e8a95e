-- From `derived` and `bundles`: `vectors`, every reading's inputs in every bundle's order.
saved_order AS (
    SELECT
        bundle_id, phase_limit,
        unnest(feature_names) AS feature,
        generate_subscripts(feature_names, 1) AS input_no
    FROM bundles
),
named_values AS (
    SELECT source, place, feature, value, change AS phase_delta_abs
    FROM (SELECT *, 0 AS phase_jump_flag, phase_delta_abs AS change FROM derived)
    UNPIVOT INCLUDE NULLS (value FOR feature IN ($signal_names, $feature_names))
),
vectors AS (
    SELECT
        bundle_id, source, place,
        list(
            CASE
                WHEN feature = 'phase_jump_flag' THEN $phase_jump
                WHEN isfinite(value) THEN value
                ELSE 0
            END
            ORDER BY input_no
        ) AS inputs
    FROM named_values JOIN saved_order USING (feature)
    GROUP BY ALL
)
