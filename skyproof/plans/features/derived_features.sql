-- From `arranged`: `derived`, with all features but the phase flag; undefined ones are not filled.
-- Tracks and epochs stay within a `source`, and sort by `leading_clock`, rx_time and `place`.
per_row AS (
    SELECT
        *,
        (ec - lc) / (pc + 1e-9) AS correlator_asymmetry,
        (ec - lc) / (ec + lc + 1e-9) AS s_curve_distortion,
        ec / (lc + 1e-9) AS correlator_ratio_el,
        ec * ec + lc * lc + pc * pc AS correlator_power,
        ec / (pc + 1e-9) AS ec_pc_ratio,
        lc / (pc + 1e-9) AS lc_pc_ratio,
        carrier_doppler_hz * 1903e-4 AS doppler_ms,
        rx_time - tow_at_current_symbol_s AS timing_offset,
        pip / (pqp + 1e-9) AS quality_ratio,
        pip * pqp AS quality_product,
        pip + pqp AS quality_sum
    FROM arranged
),
recent AS (
    SELECT
        *,
        (pseudorange_m - lag(pseudorange_m) OVER track) / (rx_time - lag(rx_time) OVER track)
            AS pseudorange_rate,
        carrier_phase_cycles - lag(carrier_phase_cycles) OVER track AS phase_delta,
        avg(if(isfinite(cn0), cn0, NULL)) OVER (track ROWS 4 PRECEDING) AS cn0_rolling_mean,
        stddev_samp(if(isfinite(cn0), cn0, NULL)) OVER (track ROWS 4 PRECEDING) AS cn0_rolling_std,
        avg(if(isfinite(tcd), tcd, NULL)) OVER (track ROWS 4 PRECEDING) AS tcd_rolling_mean,
        avg(if(isfinite(timing_offset), timing_offset, NULL)) OVER (track ROWS 9 PRECEDING)
            AS timing_offset_rolling_mean
    FROM per_row
    WHERE prn IS NOT NULL
    WINDOW track AS (PARTITION BY source, prn ORDER BY leading_clock, rx_time, place)
),
per_track AS (
    SELECT
        source, place, pseudorange_rate, phase_delta,
        cn0_rolling_mean, cn0_rolling_std, tcd_rolling_mean, timing_offset_rolling_mean,
        pseudorange_rate - doppler_ms AS doppler_pseudorange_residual,
        abs(pseudorange_rate - doppler_ms) AS doppler_pseudorange_residual_abs,
        phase_delta - lag(phase_delta) OVER track AS phase_acceleration,
        abs(phase_delta) AS phase_delta_abs,
        cn0 - cn0_rolling_mean AS cn0_deviation,
        (cn0 - cn0_rolling_mean) / (cn0_rolling_std + 1e-9) AS cn0_zscore,
        timing_offset - timing_offset_rolling_mean AS timing_offset_deviation,
        abs(timing_offset - timing_offset_rolling_mean) AS timing_offset_deviation_abs,
        tcd - tcd_rolling_mean AS tcd_residual,
        abs(tcd - tcd_rolling_mean) AS tcd_residual_abs,
        lag(cn0, 1) OVER track AS lag1_cn0,
        lag(cn0, 2) OVER track AS lag2_cn0,
        lag(carrier_doppler_hz, 1) OVER track AS lag1_carrier_doppler_hz,
        lag(carrier_doppler_hz, 2) OVER track AS lag2_carrier_doppler_hz,
        lag(s_curve_distortion, 1) OVER track AS lag1_s_curve_distortion,
        lag(s_curve_distortion, 2) OVER track AS lag2_s_curve_distortion,
        lag(correlator_asymmetry, 1) OVER track AS lag1_correlator_asymmetry,
        lag(correlator_asymmetry, 2) OVER track AS lag2_correlator_asymmetry,
        lag(cn0 - cn0_rolling_mean, 1) OVER track AS lag1_cn0_deviation,
        lag(cn0 - cn0_rolling_mean, 2) OVER track AS lag2_cn0_deviation
    FROM recent
    WINDOW track AS (PARTITION BY source, prn ORDER BY leading_clock, rx_time, place)
),
epoch_values AS (
    SELECT
        source, leading_clock, rx_time,
        count(*) AS n,
        count(prn) AS epoch_n_satellites,
        list_sort(list(cn0)) AS strengths,
        list_sort(list(carrier_doppler_hz)) AS shifts,
        if(bool_and(isfinite(cn0)), stddev_samp(cn0) FILTER (isfinite(cn0)), NULL) AS cn0_spread,
        if(
            bool_and(isfinite(carrier_doppler_hz)),
            stddev_samp(carrier_doppler_hz) FILTER (isfinite(carrier_doppler_hz)),
            NULL
        ) AS doppler_spread
    FROM arranged
    GROUP BY source, leading_clock, rx_time
),
per_epoch AS (
    SELECT
        * EXCLUDE (n, strengths, shifts),
        (strengths[(n + 1) // 2] + strengths[n // 2 + 1]) / 2 AS cn0_centre,
        (shifts[(n + 1) // 2] + shifts[n // 2 + 1]) / 2 AS doppler_centre
    FROM epoch_values
),
derived AS (
    SELECT
        *,
        cn0 - cn0_centre AS cn0_vs_constellation,
        (cn0 - cn0_centre) / (cn0_spread + 1e-9) AS cn0_constellation_zscore,
        carrier_doppler_hz - doppler_centre AS doppler_vs_constellation,
        (carrier_doppler_hz - doppler_centre) / (doppler_spread + 1e-9)
            AS doppler_constellation_zscore
    FROM per_row
    LEFT JOIN per_track USING (source, place)
    JOIN per_epoch USING (source, leading_clock, rx_time)
)
