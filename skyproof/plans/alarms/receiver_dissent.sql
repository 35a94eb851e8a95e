WITH $alarm_steps,
votes AS (SELECT * FROM steps JOIN receivers USING (receiver_id)),
compared AS (
    SELECT
        own.receiver_id, own.time_step, own.alarms,
        count(peer.alarms) >= 2 AND count(DISTINCT peer.alarms) = 1 AS comparable,
        bool_or(peer.alarms) AS peers_alarm
    FROM votes own LEFT JOIN votes peer
        ON own.site_id = peer.site_id
        AND own.time_step = peer.time_step
        AND own.receiver_id <> peer.receiver_id
    GROUP BY 1, 2, 3
)
SELECT
    receiver_id, site_id,
    count(time_step) AS n_steps,
    count(*) FILTER (comparable) AS n_compared,
    count(*) FILTER (comparable AND alarms AND NOT peers_alarm) AS n_lone_alarms,
    count(*) FILTER (comparable AND NOT alarms AND peers_alarm) AS n_lone_misses,
    (n_lone_alarms + n_lone_misses) / nullif(n_compared, 0) AS dissent_rate
FROM receivers LEFT JOIN compared USING (receiver_id)
WHERE site_id IS NOT NULL
GROUP BY receiver_id, site_id
