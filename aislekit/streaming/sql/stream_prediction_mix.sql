WITH requests AS (
    SELECT log.*, coalesce(if(y_pred >= 0, class_names[y_pred + 1], NULL), 'Unknown-' || y_pred) AS predicted
    FROM (SELECT DISTINCT * FROM scoring_log WHERE y_pred IS NOT NULL) AS log
    LEFT JOIN model_runs USING (model_id)
),
windows AS (
    SELECT timezone('UTC', scored_at)::DATE - back::INT AS window_start, predicted AS category,
           count(*) AS request_count, avg(confidence) AS mean_confidence
    FROM requests, range(7) AS days (back) GROUP BY ALL
)
SELECT window_start, category, request_count,
       request_count / sum(request_count) OVER (PARTITION BY window_start) AS share, mean_confidence
FROM windows
