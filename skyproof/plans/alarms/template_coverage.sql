WITH $new_readings,
recorded AS (
    SELECT receiver_id, coalesce(time_step, 0) AS time_step, bool_or(usable) AS usable
    FROM parsed
    GROUP BY 1, 2
),
asked AS (SELECT receiver_id, time_step, count(*) AS n FROM verdict_template GROUP BY ALL)
SELECT
    receiver_id,
    coalesce(sum(n), 0)::BIGINT AS n_lines,
    coalesce(sum(n) FILTER (time_step IS NULL), 0)::BIGINT AS n_untimed,
    count(n) FILTER (time_step IS NOT NULL) AS n_asked,
    count(n) FILTER (usable) AS n_answered,
    count(n) FILTER (NOT usable) AS n_corrupt,
    count(n) FILTER (time_step IS NOT NULL AND usable IS NULL) AS n_silent,
    count(*) FILTER (n IS NULL AND usable) AS n_unasked
FROM asked FULL JOIN recorded USING (receiver_id, time_step)
GROUP BY receiver_id
