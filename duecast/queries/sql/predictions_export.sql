SELECT 'respuesta_corrida_2024_2_5.txt' AS output_name, id, prediction FROM $apply_scorecard
