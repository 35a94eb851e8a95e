-- From `readings`: `derived`, with tracks and epochs per receiver.
arranged AS (SELECT *, receiver_id AS source, 0 AS leading_clock, row_id AS place FROM readings),
$derived_features
