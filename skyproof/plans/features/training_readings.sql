-- `readings`: the usable labelled readings.
observations AS (SELECT * FROM train_obs),
$parsed_observations
