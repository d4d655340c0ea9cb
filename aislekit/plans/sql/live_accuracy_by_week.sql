WITH requests AS (
    SELECT log.*, coalesce(if(y_pred >= 0, class_names[y_pred + 1], NULL), 'Unknown-' || y_pred) AS predicted
    FROM (SELECT DISTINCT * FROM scoring_log WHERE y_pred IS NOT NULL) AS log
    LEFT JOIN model_runs USING (model_id)
),
answers AS (
    SELECT date_trunc('week', timezone('UTC', reviewed_at))::DATE AS week_start, category, predicted
    FROM label_reviews
    JOIN requests ON requests.sku = label_reviews.sku AND scored_at <= reviewed_at
    WHERE category IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY scored_at DESC, request_id DESC) = 1
)
SELECT week_start, category, count(*) AS review_count, count(*) FILTER (predicted = category) AS right_count,
       right_count / review_count AS accuracy, review_count >= 5 AND accuracy < 0.7 AS alert
FROM answers
GROUP BY week_start, category
