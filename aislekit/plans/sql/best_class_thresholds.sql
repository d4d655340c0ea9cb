WITH scores AS (
    SELECT model_id, y_test, generate_subscripts(y_proba, 1)::INT - 1 AS class_id, unnest(y_proba) AS threshold
    FROM holdout_predictions
),
curve AS (
    SELECT DISTINCT model_id, class_id, threshold, count(*) OVER down AS positives,
           count(*) FILTER (y_test = class_id) OVER down AS hits,
           count(*) FILTER (y_test = class_id) OVER (PARTITION BY model_id, class_id) AS support
    FROM scores WINDOW down AS (PARTITION BY model_id, class_id ORDER BY threshold DESC)
)
SELECT model_id, class_id, threshold, hits / positives AS "precision", hits / support AS recall,
       2 * hits / (positives + support) AS f1_score, support
FROM curve
WHERE support > 0
QUALIFY row_number() OVER (PARTITION BY model_id, class_id ORDER BY f1_score DESC, threshold DESC) = 1
