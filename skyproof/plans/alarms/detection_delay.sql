WITH $alarm_steps,
attacked AS (
    SELECT *, time_step - row_number() OVER (PARTITION BY receiver_id ORDER BY time_step) AS attack
    FROM steps
    WHERE spoofed = 1
)
SELECT
    receiver_id,
    min(time_step) AS start_step,
    max(time_step) AS end_step,
    count(*) FILTER (alarms) AS n_alarm_steps,
    min(time_step) FILTER (alarms) - min(time_step) AS delay_s
FROM attacked
GROUP BY receiver_id, attack
