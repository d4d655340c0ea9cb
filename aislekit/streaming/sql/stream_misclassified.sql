WITH requests AS (
    SELECT log.*, coalesce(if(y_pred >= 0, class_names[y_pred + 1], NULL), 'Unknown-' || y_pred) AS predicted
    FROM (SELECT DISTINCT * FROM scoring_log WHERE y_pred IS NOT NULL) AS log
    LEFT JOIN model_runs USING (model_id)
)
SELECT request_id, review_id, sku, model_id, predicted, category AS reviewed, confidence
FROM requests JOIN label_reviews USING (sku)
WHERE predicted <> category AND reviewed_at BETWEEN scored_at AND scored_at + INTERVAL 168 HOURS
