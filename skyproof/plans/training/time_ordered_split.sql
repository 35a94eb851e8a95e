WITH $training_readings,
timed AS (SELECT row_id, coalesce(time_step, 0) AS time_step FROM readings)
SELECT
    *,
    if(
        dense_rank() OVER (ORDER BY time_step) <= 4 * count(DISTINCT time_step) OVER () // 5,
        'fit',
        'holdout'
    ) AS side
FROM timed
