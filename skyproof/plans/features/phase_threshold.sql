WITH $training_readings, $features_by_receiver,
changes AS (
    SELECT
        count(*) AS n_values,
        list_sort(list(phase_delta_abs)) AS sorted,
        99e-2 * (count(*) - 1) AS place
    FROM derived
    WHERE NOT isnan(phase_delta_abs)
),
neighbours AS (
    SELECT
        n_values,
        place - floor(place) AS weight,
        sorted[floor(place)::BIGINT + 1] AS low,
        sorted[ceil(place)::BIGINT + 1] AS high
    FROM changes
)
SELECT n_values, if(low = high, low, low + weight * (high - low)) AS phase_limit FROM neighbours
