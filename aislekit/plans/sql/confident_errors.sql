SELECT model_id, product_id,
       row_number() OVER (PARTITION BY model_id ORDER BY y_proba[y_pred + 1] DESC, product_id) AS place,
       coalesce(class_names[y_test + 1], 'Unknown-' || y_test) AS true_name,
       coalesce(class_names[y_pred + 1], 'Unknown-' || y_pred) AS pred_name,
       y_proba[y_pred + 1] AS confidence, y_proba[y_test + 1] AS true_probability, title, sku
FROM holdout_predictions LEFT JOIN model_runs USING (model_id) LEFT JOIN products USING (product_id)
WHERE y_pred <> y_test AND y_proba[y_pred + 1] >= 0.9
