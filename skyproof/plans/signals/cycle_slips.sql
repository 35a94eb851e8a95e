WITH $new_readings,
changes AS (
    SELECT
        receiver_id, rx_time, prn,
        rx_time - lag(rx_time) OVER track AS elapsed,
        carrier_phase_cycles - lag(carrier_phase_cycles) OVER track AS turned,
        (carrier_doppler_hz + lag(carrier_doppler_hz) OVER track) / 2 AS mean_doppler
    FROM readings
    WHERE prn > 0
        AND isfinite(rx_time) AND isfinite(carrier_phase_cycles) AND isfinite(carrier_doppler_hz)
    WINDOW track AS (PARTITION BY receiver_id, prn ORDER BY rx_time, row_id)
)
SELECT
    receiver_id, rx_time,
    count(DISTINCT prn) AS n_compared,
    count(DISTINCT prn) FILTER (abs(turned - elapsed * mean_doppler) > 50) AS n_slipped,
    max(abs(turned - elapsed * mean_doppler)) AS max_slip_cycles
FROM changes
WHERE elapsed > 0 AND elapsed <= 5
GROUP BY receiver_id, rx_time
HAVING n_slipped > 0
