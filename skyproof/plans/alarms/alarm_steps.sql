-- `steps`: every timed step of the archive, with its highest score and whether that alarms.
$archived_scores,
steps AS (
    SELECT
        receiver_id, time_step,
        max(proba) AS proba, max(spoofed) AS spoofed, max(scores.proba) > 0.5 AS alarms
    FROM scores
    WHERE time_step IS NOT NULL
    GROUP BY receiver_id, time_step
)
