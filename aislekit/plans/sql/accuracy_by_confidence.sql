WITH judged AS (
    SELECT model_id, min_percent::INT AS min_percent, y_proba[y_pred + 1] >= min_percent / 100 AS accepted,
           (y_pred = y_test)::INT AS is_right
    FROM holdout_predictions, range(0, 100, 10) AS cutoffs (min_percent)
)
SELECT model_id, min_percent, count(*) FILTER (accepted) AS accepted_rows, avg(accepted::INT) AS coverage,
       avg(is_right) FILTER (accepted) AS accepted_accuracy, avg(is_right) FILTER (NOT accepted) AS routed_accuracy
FROM judged
GROUP BY ALL
