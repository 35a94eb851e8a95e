-- Whether a derived row's phase changed by more than `phase_limit`.
coalesce(NOT isnan(phase_delta_abs) AND phase_delta_abs > phase_limit, false)::INT
