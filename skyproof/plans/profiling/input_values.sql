-- `input_values`: one row per row of the feature tables and model input.
input_values AS (
    SELECT data_set, row_id, spoofed, feature, value
    FROM ($build_feature_tables)
    UNPIVOT (value FOR feature IN ($signal_names, $feature_names))
)
