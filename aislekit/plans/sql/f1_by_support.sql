WITH classes AS (
    SELECT model_id, class_id,
           count(*) FILTER (y_test = class_id) AS support,
           count(*) FILTER (y_pred = class_id) AS predicted,
           count(*) FILTER (y_test = y_pred) AS correct,
           2 * correct / (support + predicted) AS f1_score
    FROM (SELECT *, unnest(list_distinct([y_test, y_pred])) AS class_id FROM holdout_predictions)
    GROUP BY model_id, class_id
)
SELECT model_id, if(support = 0, 0, pow(2, floor(log2(greatest(support, 1)))))::BIGINT AS support_from,
       count(*)::INT AS class_count, sum(support)::BIGINT AS total_support, avg(f1_score) AS mean_f1,
       min(f1_score) AS min_f1, count(*) FILTER (f1_score < 0.3)::INT AS weak_classes
FROM classes
GROUP BY ALL
