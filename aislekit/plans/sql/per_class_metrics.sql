WITH classes AS (
    SELECT model_id, class_id,
           count(*) FILTER (y_test = class_id) AS support,
           count(*) FILTER (y_pred = class_id) AS predicted,
           count(*) FILTER (y_test = y_pred) AS correct,
           2 * correct / (support + predicted) AS f1_score
    FROM (SELECT *, unnest(list_distinct([y_test, y_pred])) AS class_id FROM holdout_predictions)
    GROUP BY model_id, class_id
)
SELECT model_id, class_id, class_names[class_id + 1] AS class_name, correct / greatest(predicted, 1) AS "precision",
       correct / greatest(support, 1) AS recall, f1_score, support, recall AS accuracy
FROM classes JOIN model_runs USING (model_id)
WHERE class_name IS NOT NULL
