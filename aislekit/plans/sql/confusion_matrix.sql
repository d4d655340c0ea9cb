WITH classes AS (SELECT DISTINCT model_id, unnest([y_test, y_pred]) AS class_id FROM holdout_predictions),
cells AS (SELECT model_id, y_test AS true_id, y_pred AS pred_id, count(*) AS n FROM holdout_predictions GROUP BY ALL)
SELECT model_id, true_id, pred_id, coalesce(class_names[true_id + 1], 'Unknown-' || true_id) AS true_name,
       coalesce(class_names[pred_id + 1], 'Unknown-' || pred_id) AS pred_name, coalesce(n, 0) AS row_count
FROM classes AS truths (model_id, true_id)
JOIN classes AS guesses (model_id, pred_id) USING (model_id)
LEFT JOIN cells USING (model_id, true_id, pred_id)
LEFT JOIN model_runs USING (model_id)
