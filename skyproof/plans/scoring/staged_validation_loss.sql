WITH $training_readings, $features_by_receiver, bundles AS (FROM model_bundles), $reached_leaves,
margins AS (
    SELECT
        bundle_id, tree_no,
        if(spoofed = 1, -1, 1)
            * sum(leaf_value) OVER (PARTITION BY bundle_id, place ORDER BY tree_no)
            AS against
    FROM leaves JOIN arranged USING (source, place)
    WHERE boosted
),
losses AS (
    SELECT
        bundle_id,
        tree_no AS round_no,
        avg(greatest(against, 0) + ln(1 + exp(-abs(against)))) AS log_loss
    FROM margins
    GROUP BY ALL
),
leaders AS (
    SELECT
        *,
        arg_min(round_no, (log_loss, round_no)) OVER (PARTITION BY bundle_id ORDER BY round_no)
            AS best
    FROM losses
),
stops AS (
    SELECT
        bundle_id,
        coalesce(min(round_no) FILTER (round_no - best = 50), max(round_no)) AS stop,
        coalesce(min(best) FILTER (round_no - best = 50), max(best)) AS chosen
    FROM leaders
    GROUP BY bundle_id
)
SELECT bundle_id, round_no, log_loss, round_no <= stop AS reached, round_no = chosen AS is_best
FROM losses JOIN stops USING (bundle_id)
