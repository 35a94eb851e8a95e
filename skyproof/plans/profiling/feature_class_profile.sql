WITH $input_values
SELECT
    feature, spoofed,
    count(*) AS n_rows,
    favg(value) AS mean_value,
    stddev_samp(value) AS std_value,
    min(value) AS min_value,
    max(value) AS max_value
FROM input_values
WHERE data_set = 'train'
GROUP BY ALL
