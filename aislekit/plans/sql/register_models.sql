WITH runs AS (
    SELECT *, regexp_full_match(model_id, '[0-9]{8}_[0-9]{6}') AS stamped,
           CASE WHEN json_valid(metadata) THEN metadata::JSON END AS document
    FROM model_runs
)
SELECT model_id, CASE WHEN stamped THEN timezone('UTC', try_strptime(model_id, '%Y%m%d_%H%M%S')) END AS training_date,
       stamped AND model_id = max(model_id) FILTER (stamped) OVER () AS is_latest,
       len(class_names)::INT AS class_count, coalesce(json_type(document) = 'OBJECT', false) AS readable,
       try_cast((document -> '$.best_cv_score')::VARCHAR AS DOUBLE) AS best_cv_score,
       try_cast((document -> '$.best_params.n_estimators')::VARCHAR AS DOUBLE) AS n_estimators,
       try_cast((document -> '$.best_params.max_depth')::VARCHAR AS DOUBLE) AS max_depth,
       try_cast((document -> '$.best_params.learning_rate')::VARCHAR AS DOUBLE) AS learning_rate,
       try_cast((document -> '$.best_params.min_child_weight')::VARCHAR AS DOUBLE) AS min_child_weight,
       try_cast((document -> '$.best_params.gamma')::VARCHAR AS DOUBLE) AS gamma,
       try_cast((document -> '$.best_params.subsample')::VARCHAR AS DOUBLE) AS subsample,
       try_cast((document -> '$.best_params.colsample_bytree')::VARCHAR AS DOUBLE) AS colsample_bytree
FROM runs
