WITH $training_readings,
labels AS (SELECT row_id, coalesce(spoofed, 0) AS spoofed FROM readings)
SELECT
    *,
    count(*) OVER () / (count(DISTINCT spoofed) OVER () * count(*) OVER (PARTITION BY spoofed))
        AS weight
FROM labels
