-- Aggregates over `proba`, `threshold` and `spoofed`: the four outcomes and their weighted F1.
count(*) FILTER (proba > threshold AND spoofed = 1) AS tp,
count(*) FILTER (proba > threshold AND spoofed = 0) AS fp,
count(*) FILTER (proba <= threshold AND spoofed = 1) AS fn,
count(*) FILTER (proba <= threshold AND spoofed = 0) AS tn,
(
    (tp + fn) * (2 * tp / greatest(2 * tp + fp + fn, 1))
    + (tn + fp) * (2 * tn / greatest(2 * tn + fp + fn, 1))
) / greatest(tp + fp + fn + tn, 1) AS weighted_f1
