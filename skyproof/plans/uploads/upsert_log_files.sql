WITH $capture_lines,
captures AS (
    SELECT
        receiver_id, file_name,
        arg_max(file_id, (uploaded_at, file_id)) AS file_id,
        count(*) AS n_uploads
    FROM files
    WHERE status = 'accepted'
    GROUP BY receiver_id, file_name
)
SELECT
    captures.*,
    count(line_no) AS n_rows,
    min(time_step) AS first_step,
    max(time_step) AS last_step
FROM captures LEFT JOIN (SELECT * FROM capture_lines WHERE usable) USING (file_id)
GROUP BY ALL
