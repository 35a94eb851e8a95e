WITH $new_readings,
changes AS (
    SELECT
        *,
        rx_time - lag(rx_time) OVER track AS elapsed,
        (rx_time - tow_at_current_symbol_s) - lag(rx_time - tow_at_current_symbol_s) OVER track
            AS offset_change
    FROM readings
    WHERE prn > 0
        AND isfinite(rx_time) AND isfinite(tow_at_current_symbol_s) AND isfinite(carrier_doppler_hz)
    WINDOW track AS (PARTITION BY receiver_id, prn ORDER BY rx_time, row_id)
),
delays AS (
    SELECT
        *,
        offset_change - elapsed * carrier_doppler_hz * 1903e-4 / 299792458 AS delay,
        elapsed > 0 AND elapsed <= 5 AND delay > 1e-6 AS delayed
    FROM changes
)
SELECT
    receiver_id, rx_time,
    count(DISTINCT prn) AS n_satellites,
    count(DISTINCT prn) FILTER (delayed) AS n_delayed,
    max(delay) FILTER (delayed) * 1e6 AS max_delay_us
FROM delays
GROUP BY receiver_id, rx_time
HAVING n_delayed >= 4
