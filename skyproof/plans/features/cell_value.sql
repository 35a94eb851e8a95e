-- The number that the text `cell` holds, or null.
try_cast(
    regexp_extract(
        cell,
        '\A[ \t\n\v\f\r]*([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
        || '|[iI][nN][fF]([iI][nN][iI][tT][yY])?))[ \t\n\v\f\r]*\z',
        1
    ) AS DOUBLE
)
