WITH $archived_scores,
ranked AS (
    SELECT receiver_id, spoofed, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM scores
    WINDOW rising AS (PARTITION BY receiver_id ORDER BY proba)
),
areas AS (SELECT receiver_id, count(*) AS n_rows, $rank_sum_area AS auc FROM ranked GROUP BY 1),
sweeps AS (
    SELECT receiver_id, threshold, $outcomes
    FROM $candidates JOIN scores ON true
    GROUP BY receiver_id, threshold
),
under_fleet_threshold AS (
    SELECT receiver_id, weighted_f1 AS fleet_f1
    FROM sweeps
    WHERE threshold = (SELECT threshold FROM ($best_threshold))
)
SELECT receiver_id, n_rows, auc, threshold, weighted_f1, fleet_f1
FROM areas JOIN sweeps USING (receiver_id) JOIN under_fleet_threshold USING (receiver_id)
QUALIFY row_number() OVER (PARTITION BY receiver_id ORDER BY $best_first) = 1
