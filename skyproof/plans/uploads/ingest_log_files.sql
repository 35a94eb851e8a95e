WITH $capture_lines
SELECT * EXCLUDE (usable) FROM capture_lines WHERE usable
