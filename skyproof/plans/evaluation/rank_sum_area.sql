-- An aggregate over `spoofed` and `mid_rank`: the ROC area as the Mann-Whitney statistic.
(sum(spoofed * mid_rank) - sum(spoofed) * (sum(spoofed) + 1) / 2)
    / nullif(sum(spoofed) * sum(1 - spoofed), 0)
