WITH $alarm_steps
SELECT
    site_id, time_step,
    count(*) AS n_reporting,
    count(*) FILTER (alarms) AS n_alarming,
    CASE
        WHEN n_alarming = 0 THEN 'clear'
        WHEN n_reporting < 3 THEN 'no_quorum'
        WHEN 3 * n_alarming >= 2 * n_reporting THEN 'confirmed'
        ELSE 'local'
    END AS status
FROM steps JOIN receivers USING (receiver_id)
WHERE site_id IS NOT NULL
GROUP BY site_id, time_step
