-- A raw row's place among the deliveries of the same reading, from 1.
row_number() OVER (
    PARTITION BY
        receiver_id, time_step, channel, prn, spoofed,
        carrier_doppler_hz, pseudorange_m, rx_time, tow, carrier_phase,
        ec, lc, pc, pip, pqp, tcd, cn0
    ORDER BY received_at, row_id
)
