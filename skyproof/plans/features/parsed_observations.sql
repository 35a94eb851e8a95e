-- From `observations`: `parsed`, with null for a cell that is no number, and its usable `readings`.
parsed_cells AS (
    SELECT
        * EXCLUDE (
            carrier_doppler_hz, pseudorange_m, rx_time, tow, carrier_phase,
            ec, lc, pc, pip, pqp, tcd, cn0
        ),
        list_transform(
            [carrier_doppler_hz, pseudorange_m, rx_time, tow, carrier_phase,
             ec, lc, pc, pip, pqp, tcd, cn0],
            lambda cell: $cell_value
        ) AS cells
    FROM observations
),
parsed AS (
    SELECT
        * EXCLUDE (cells),
        cells[1] AS carrier_doppler_hz, cells[2] AS pseudorange_m, cells[3] AS rx_time,
        cells[4] AS tow_at_current_symbol_s, cells[5] AS carrier_phase_cycles,
        cells[6] AS ec, cells[7] AS lc, cells[8] AS pc, cells[9] AS pip, cells[10] AS pqp,
        cells[11] AS tcd, cells[12] AS cn0,
        list_count(cells) = 12 AS usable
    FROM parsed_cells
),
readings AS (SELECT * EXCLUDE (usable) FROM parsed WHERE usable)
