WITH $training_readings
SELECT
    row_id, receiver_id, time_step, channel, prn,
    carrier_doppler_hz, pseudorange_m, rx_time, tow_at_current_symbol_s, carrier_phase_cycles,
    ec, lc, pc, pip, pqp, tcd, cn0, spoofed
FROM readings
