WITH classes AS (
    SELECT model_id, class_id,
           count(*) FILTER (y_test = class_id) AS support,
           count(*) FILTER (y_pred = class_id) AS predicted,
           count(*) FILTER (y_test = y_pred) AS correct,
           2 * correct / (support + predicted) AS f1_score
    FROM (SELECT *, unnest(list_distinct([y_test, y_pred])) AS class_id FROM holdout_predictions)
    GROUP BY model_id, class_id
),
successions AS (
    SELECT model_id, lag(model_id) OVER (ORDER BY model_id) AS previous_model_id
    FROM holdout_predictions GROUP BY model_id QUALIFY previous_model_id IS NOT NULL
),
named AS (
    SELECT model_id, class_names[class_id + 1] AS class_name, support, f1_score
    FROM classes JOIN model_runs USING (model_id) WHERE class_name IS NOT NULL
)
SELECT named.*, earlier.f1_score AS previous_f1, named.f1_score - earlier.f1_score AS f1_change,
       coalesce(round(f1_change, 9) < -0.05, false) AS alert
FROM named
JOIN successions USING (model_id)
LEFT JOIN named AS earlier ON earlier.model_id = previous_model_id AND earlier.class_name = named.class_name
