-- The ten measurements other than the clocks.
carrier_doppler_hz, pseudorange_m, carrier_phase_cycles, ec, lc, pc, pip, pqp, tcd, cn0
