WITH $new_readings, $features_by_receiver, $newest_bundle, $scored_readings
SELECT
    receiver_id,
    (row_number() OVER (PARTITION BY receiver_id ORDER BY round(anomaly, 9), row_id))::INT
        AS rank_no,
    row_id, prn,
    coalesce(time_step, 0) AS time_step,
    proba, anomaly
FROM scored
WHERE prn > 0 AND proba <= 0.5
QUALIFY rank_no <= 10
