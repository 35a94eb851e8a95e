WITH $new_readings,
steps AS (
    SELECT receiver_id, time_step, median(tcd) AS observed_delay_m
    FROM readings
    WHERE prn > 0 AND time_step IS NOT NULL AND isfinite(tcd)
    GROUP BY receiver_id, time_step
)
SELECT
    receiver_id, time_step, observed_delay_m, map_time,
    1624e-4 * tec AS expected_delay_m,
    observed_delay_m - 1624e-4 * tec AS excess_delay_m
FROM steps
LEFT JOIN $placed_receivers USING (receiver_id)
LEFT JOIN iono_maps
    ON cell_lat = 5 * floor(lat / 5) AND cell_lon = 5 * floor(lon / 5)
    AND isfinite(tec) AND map_time <= time_step
WINDOW latest_first AS (PARTITION BY receiver_id, time_step ORDER BY map_time DESC, entry_id DESC)
QUALIFY row_number() OVER latest_first = 1
