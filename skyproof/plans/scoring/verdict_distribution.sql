SELECT spoofed, count(line_id) AS n_lines
FROM (VALUES (0), (1)) verdicts (spoofed) LEFT JOIN ($predict_submission) USING (spoofed)
GROUP BY spoofed
