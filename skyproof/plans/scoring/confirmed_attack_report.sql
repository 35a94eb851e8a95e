WITH sited AS MATERIALIZED (
    SELECT scores.*, site_id, prn
    FROM ($ensemble_scores) scores
    JOIN test_obs USING (row_id, receiver_id)
    JOIN receivers USING (receiver_id)
    WHERE test_obs.time_step IS NOT NULL AND site_id IS NOT NULL
),
confirmed AS (
    SELECT
        site_id, time_step,
        time_step - lag(time_step) OVER (PARTITION BY site_id ORDER BY time_step) AS gap
    FROM sited
    GROUP BY site_id, time_step
    HAVING count(DISTINCT receiver_id) >= 3
        AND 3 * count(DISTINCT receiver_id) FILTER (flagged = 1) >= 2 * count(DISTINCT receiver_id)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 5) OVER (PARTITION BY site_id ORDER BY time_step) AS attack
    FROM confirmed
),
evidence AS (
    SELECT *, row_number() OVER (PARTITION BY receiver_id, time_step) AS place_in_step
    FROM sited
    JOIN numbered USING (site_id, time_step)
    LEFT JOIN ($baseline_deviation) USING (row_id, receiver_id)
    LEFT JOIN ($ionosphere_cross_check) USING (receiver_id, time_step)
    WHERE flagged = 1
)
SELECT
    site_id,
    min(time_step) AS start_step,
    max(time_step) AS end_step,
    count(DISTINCT time_step) AS n_confirmed,
    count(DISTINCT receiver_id) AS n_receivers,
    coalesce(list_sort(list(DISTINCT prn) FILTER (prn > 0)), []) AS satellites,
    max(final_proba) AS peak_confidence,
    avg(cn0_baseline_z) AS mean_cn0_baseline_z,
    avg(excess_delay_m) FILTER (place_in_step = 1) AS mean_excess_delay_m
FROM evidence
GROUP BY site_id, attack
