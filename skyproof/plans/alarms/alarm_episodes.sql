WITH $alarm_steps,
gaps AS (
    SELECT *, time_step - lag(time_step) OVER (PARTITION BY receiver_id ORDER BY time_step) AS gap
    FROM steps
    WHERE alarms
),
numbered AS (
    SELECT
        receiver_id, time_step,
        count(*) FILTER (gap > 5) OVER (PARTITION BY receiver_id ORDER BY time_step) AS episode
    FROM gaps
)
SELECT
    receiver_id,
    min(time_step) AS start_step,
    max(time_step) AS end_step,
    count(DISTINCT time_step) AS n_alarm_steps,
    max(proba) AS peak_confidence,
    count(DISTINCT prn) FILTER (prn > 0 AND proba > 0.5) AS n_satellites
FROM numbered JOIN scores USING (receiver_id, time_step)
GROUP BY receiver_id, episode
