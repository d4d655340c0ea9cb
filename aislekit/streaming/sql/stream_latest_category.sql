WITH requests AS (
    SELECT log.*, coalesce(if(y_pred >= 0, class_names[y_pred + 1], NULL), 'Unknown-' || y_pred) AS predicted
    FROM (SELECT DISTINCT * FROM scoring_log WHERE y_pred IS NOT NULL) AS log
    LEFT JOIN model_runs USING (model_id)
)
SELECT sku, request_id, scored_at, model_id, predicted AS category, confidence,
       count(*) OVER (PARTITION BY sku) AS request_count
FROM requests
WHERE sku <> ''
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY scored_at DESC, request_id DESC) = 1
