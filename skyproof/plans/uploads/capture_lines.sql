-- `files`, each upload once with the findings on its header, and their parsed `capture_lines`.
texts AS (
    SELECT
        * EXCLUDE (csv_text),
        list_filter(regexp_split_to_array(coalesce(csv_text, ''), '\r?\n'), lambda line: line <> '')
            AS text_lines
    FROM (SELECT DISTINCT * FROM log_files)
),
headers AS (
    SELECT
        *,
        list_transform(
            string_split(text_lines[1], ','),
            lambda name: CASE name
                WHEN 'TOW' THEN 'TOW_at_current_symbol_s'
                WHEN 'Carrier_phase' THEN 'Carrier_phase_cycles'
                ELSE name
            END
        ) AS names,
        ['Carrier_Doppler_hz', 'Pseudorange_m', 'RX_time', 'TOW_at_current_symbol_s',
         'Carrier_phase_cycles', 'EC', 'LC', 'PC', 'PIP', 'PQP', 'TCD', 'CN0'] AS measurements
    FROM texts
),
findings AS (
    SELECT
        *,
        list_sort(list_filter(measurements || ['PRN'], lambda name: name NOT IN names)) AS absent,
        list_filter(
            ['label', 'Label', 'spoofed', 'class', 'target', 'Spoofed'], lambda name: name IN names
        )[1] AS label_column
    FROM headers
),
files AS (
    SELECT
        *,
        if(names IS NULL, 'empty', if(len(absent) > 0, 'rejected', 'accepted'))
            AS status
    FROM findings
),
line_cells AS (
    SELECT
        * EXCLUDE (text_lines),
        generate_subscripts(text_lines[2:], 1) AS line_no,
        string_split(unnest(text_lines[2:]), ',') AS cells
    FROM files
),
line_values AS (
    SELECT
        *,
        list_transform(
            list_transform(measurements, lambda name: cells[list_position(names, name)]),
            lambda cell: $cell_value
        ) AS numbers,
        list_transform(
            ['time', 'channel', 'PRN', label_column],
            lambda name: regexp_extract(
                cells[list_position(names, name)],
                '\A[ \t\n\v\f\r]*([+-]?[0-9]+)[ \t\n\v\f\r]*\z',
                1
            )
        ) AS digits
    FROM line_cells
),
capture_lines AS (
    SELECT
        file_id, line_no, receiver_id,
        try_cast(digits[1] AS BIGINT) AS time_step,
        try_cast(digits[2] AS INT) AS channel,
        try_cast(digits[3] AS INT) AS prn,
        numbers[1] AS carrier_doppler_hz, numbers[2] AS pseudorange_m, numbers[3] AS rx_time,
        numbers[4] AS tow_at_current_symbol_s, numbers[5] AS carrier_phase_cycles,
        numbers[6] AS ec, numbers[7] AS lc, numbers[8] AS pc, numbers[9] AS pip, numbers[10] AS pqp,
        numbers[11] AS tcd, numbers[12] AS cn0,
        try_cast(digits[4] AS INT) AS spoofed,
        status = 'accepted' AND len(cells) <= len(names) AND list_count(numbers) = 12 AS usable
    FROM line_values
)
