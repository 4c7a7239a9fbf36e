-- Shared step: one row per loan to classify and feature.
FROM (SELECT seq, id, COLUMNS(* EXCLUDE (seq, id))::VARCHAR FROM $scoring_features)
UNPIVOT INCLUDE NULLS (category FOR feature IN (COLUMNS(* EXCLUDE (seq, id))))
