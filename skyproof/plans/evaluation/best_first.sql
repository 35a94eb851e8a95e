-- The order in which a sweep's best threshold comes first.
round(weighted_f1, 12) DESC, weighted_f1 = 0 AND threshold <> 0.5, threshold
