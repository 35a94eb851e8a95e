WITH $capture_lines
SELECT
    file_id, receiver_id, status,
    if(status = 'rejected', array_to_string(absent, ','), NULL) AS missing_columns,
    label_column,
    len(text_lines[2:]) AS n_lines,
    (SELECT count(*) FROM capture_lines WHERE usable AND file_id = files.file_id) AS n_usable
FROM files
