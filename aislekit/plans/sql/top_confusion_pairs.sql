WITH cells AS (
    SELECT model_id, y_test, y_pred, count(*) AS n, n / sum(n) OVER (PARTITION BY model_id, y_test) AS share_of_true
    FROM holdout_predictions GROUP BY model_id, y_test, y_pred
),
mirrored AS (SELECT model_id, cells.y_pred AS y_test, cells.y_test AS y_pred, n AS opposite FROM cells)
SELECT model_id, row_number() OVER (PARTITION BY model_id ORDER BY n DESC, y_test, y_pred)::INT AS place,
       coalesce(class_names[y_test + 1], 'Unknown-' || y_test) AS true_name,
       coalesce(class_names[y_pred + 1], 'Unknown-' || y_pred) AS pred_name,
       n AS error_count, share_of_true, coalesce(opposite, 0) AS reverse_count
FROM cells LEFT JOIN mirrored USING (model_id, y_test, y_pred) LEFT JOIN model_runs USING (model_id)
WHERE y_test <> y_pred
QUALIFY place <= 10
