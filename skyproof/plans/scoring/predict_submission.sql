WITH steps AS (
    SELECT receiver_id, time_step, max(flagged) AS verdict, max(final_proba) AS highest
    FROM ($ensemble_scores)
    GROUP BY ALL
)
SELECT
    line_id, receiver_id, time_step, remark,
    coalesce(verdict, 0) AS spoofed,
    coalesce(highest, 0) AS confidence
FROM verdict_template LEFT JOIN steps USING (receiver_id, time_step)
