WITH RECURSIVE episodes AS (
    SELECT *, row_number() OVER (ORDER BY start_step, receiver_id) AS id
    FROM ($alarm_episodes) LEFT JOIN $placed_receivers USING (receiver_id)
),
links AS (
    SELECT a.id AS here, b.id AS there
    FROM episodes a JOIN episodes b ON a.start_step <= b.end_step AND b.start_step <= a.end_step
    WHERE 2 * 6371000 * asin(sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    )) <= 200
),
reachable AS (
    SELECT id, id AS reached FROM episodes
    UNION
    SELECT id, there FROM reachable JOIN links ON reached = here
)
SELECT
    arg_min(receiver_id, id) AS first_receiver_id,
    min(start_step) AS start_step,
    max(end_step) AS end_step,
    count(*) AS n_episodes,
    count(DISTINCT receiver_id) AS n_receivers,
    max(peak_confidence) AS peak_confidence
FROM episodes JOIN (SELECT id, min(reached) AS incident FROM reachable GROUP BY id) USING (id)
GROUP BY incident
