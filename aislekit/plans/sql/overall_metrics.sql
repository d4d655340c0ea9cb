WITH classes AS (
    SELECT model_id, class_id,
           count(*) FILTER (y_test = class_id) AS support,
           count(*) FILTER (y_pred = class_id) AS predicted,
           count(*) FILTER (y_test = y_pred) AS correct,
           2 * correct / (support + predicted) AS f1_score
    FROM (SELECT *, unnest(list_distinct([y_test, y_pred])) AS class_id FROM holdout_predictions)
    GROUP BY model_id, class_id
),
ratios AS (SELECT *, correct / greatest(predicted, 1) AS p, correct / greatest(support, 1) AS r FROM classes),
averages AS (
    SELECT model_id, sum(correct) / sum(support) AS accuracy,
           avg(p) AS precision_macro, avg(r) AS recall_macro, avg(f1_score) AS f1_macro,
           sum(p * support) / sum(support) AS precision_weighted, sum(r * support) / sum(support) AS recall_weighted,
           sum(f1_score * support) / sum(support) AS f1_weighted
    FROM ratios GROUP BY model_id
),
places AS (
    SELECT model_id, row_number() OVER (PARTITION BY model_id, product_id ORDER BY p DESC, class_id DESC) AS place
    FROM (SELECT *, unnest(y_proba) AS p, generate_subscripts(y_proba, 1) - 1 AS class_id FROM holdout_predictions)
    QUALIFY class_id = y_test
),
tops AS (
    SELECT model_id, avg((place <= 3)::INT) AS top3_accuracy, avg((place <= 5)::INT) AS top5_accuracy
    FROM places GROUP BY model_id
)
SELECT model_id, metric, value
FROM (SELECT * FROM averages JOIN tops USING (model_id)) UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE (model_id))))
