WITH $alarm_steps
SELECT
    floor(lat)::INT AS cell_lat,
    floor(lon)::INT AS cell_lon,
    floor(time_step / 3600)::BIGINT * 3600 AS hour_start,
    count(*) AS n_steps,
    count(*) FILTER (alarms) AS n_alarm_steps,
    count(DISTINCT receiver_id) AS n_receivers,
    count(DISTINCT receiver_id) FILTER (alarms) AS n_alarm_receivers,
    max(proba) AS peak_confidence
FROM steps JOIN $placed_receivers USING (receiver_id)
GROUP BY 1, 2, 3
