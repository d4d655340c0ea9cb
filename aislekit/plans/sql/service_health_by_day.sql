WITH requests AS (SELECT *, count(*) AS deliveries FROM scoring_log GROUP BY ALL)
SELECT timezone('UTC', scored_at)::DATE AS day, model_id, count(*) AS request_count,
       count(*) FILTER (y_pred IS NULL) AS failed_count, failed_count / request_count AS failure_rate,
       avg(confidence) AS mean_confidence,
       count(*) FILTER (logged_at > scored_at + INTERVAL 1 HOUR) AS late_count,
       count(*) FILTER (deliveries > 1) AS redelivered_count
FROM requests
GROUP BY day, model_id
