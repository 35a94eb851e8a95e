-- `readings`: the usable readings that await a verdict.
observations AS (SELECT * FROM test_obs),
$parsed_observations
