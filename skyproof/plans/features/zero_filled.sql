-- Every column, with 0 in place of null, NaN and infinity.
if(isfinite(COLUMNS('(.*)')::DOUBLE), COLUMNS('(.*)'), 0) AS "\1"
