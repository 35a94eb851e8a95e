WITH $archived_scores
SELECT
    bin_no::INT AS bin_no,
    count(proba) AS n_rows,
    avg(proba) AS mean_proba,
    avg(spoofed) AS spoofed_share,
    avg(pow(proba - spoofed, 2)) AS brier
FROM range(10) bins (bin_no)
LEFT JOIN scores ON proba >= bin_no / 10 AND (proba < (bin_no + 1) / 10 OR bin_no = 9)
GROUP BY bins.bin_no
