-- Shared step: one row per labelled training row and feature.
FROM (SELECT seq, label, COLUMNS(* EXCLUDE (seq, id, label))::VARCHAR
      FROM $training_features WHERE label IN (0, 1))
UNPIVOT INCLUDE NULLS (category FOR feature IN (COLUMNS(* EXCLUDE (seq, label))))
