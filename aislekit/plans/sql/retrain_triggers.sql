WITH requests AS (
    SELECT log.*, if(y_pred >= 0, class_names[y_pred + 1], NULL) AS predicted
    FROM (SELECT DISTINCT * FROM scoring_log WHERE y_pred IS NOT NULL) AS log
    LEFT JOIN model_runs USING (model_id)
),
answers AS (
    SELECT date_trunc('week', timezone('UTC', reviewed_at))::DATE AS week_start, category, predicted
    FROM label_reviews
    JOIN requests ON requests.sku = label_reviews.sku AND scored_at <= reviewed_at
    WHERE category IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY scored_at DESC, request_id DESC) = 1
),
checked AS (SELECT week_start, count(*) FILTER (predicted = category) / count(*) AS accuracy FROM answers GROUP BY ALL),
weeks AS (
    SELECT date_trunc('week', timezone('UTC', received_at))::DATE AS week_start, count(*) AS n,
           avg((price IS NULL)::INT) AS unpriced
    FROM (SELECT DISTINCT listing_id, received_at, price FROM listings) GROUP BY ALL
),
signals AS (
    SELECT week_start, sum(n) OVER (ORDER BY week_start) / (SELECT count(*) FROM products) AS growth,
           unpriced - (SELECT avg((price IS NULL)::INT) FROM products) AS null_price_gap, accuracy
    FROM weeks LEFT JOIN checked USING (week_start)
)
SELECT *, list_filter([
           if(round(growth, 9) > 0.2, 'volume', NULL),
           if(abs(round(null_price_gap, 9)) > 0.1, 'drift', NULL),
           if(round(accuracy, 9) < 0.8, 'accuracy', NULL)
       ], lambda reason: reason IS NOT NULL) AS reasons, len(reasons) > 0 AS retrain
FROM signals
