-- The receivers with a valid position.
(SELECT * FROM receivers WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND NOT isnan(lat + lon))
