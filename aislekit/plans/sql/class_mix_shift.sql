WITH requests AS (
    SELECT log.*, coalesce(if(y_pred >= 0, class_names[y_pred + 1], NULL), 'Unknown-' || y_pred) AS predicted
    FROM (SELECT DISTINCT * FROM scoring_log WHERE y_pred IS NOT NULL) AS log
    LEFT JOIN model_runs USING (model_id)
),
live AS (
    SELECT date_trunc('month', timezone('UTC', scored_at))::DATE AS month_start, predicted AS category, count(*) AS n
    FROM requests GROUP BY ALL
),
trained AS (
    SELECT category, count(*) / sum(count(*)) OVER () AS share FROM products
    WHERE category IS NOT NULL GROUP BY category
)
SELECT month_start, category, coalesce(n, 0) AS request_count,
       request_count / sum(n) OVER (PARTITION BY month_start) AS live_share,
       coalesce(share, 0) AS training_share, live_share - training_share AS share_change
FROM live FULL JOIN (SELECT * FROM trained, (SELECT DISTINCT month_start FROM live)) USING (month_start, category)
