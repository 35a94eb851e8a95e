-- `scores`: the archived scores with a valid probability; unlabelled ones count as genuine.
scores AS (
    SELECT * REPLACE (coalesce(spoofed, 0) AS spoofed)
    FROM score_archive
    -- Parquet statistics ignore NaN, so a range test alone may be optimised away.
    WHERE proba BETWEEN 0 AND 1 AND NOT isnan(proba)
)
