WITH answers AS (
    SELECT model_id, scored_at, category, if(y_pred >= 0, class_names[y_pred + 1], NULL) AS name
    FROM label_reviews
    JOIN scoring_log ON scoring_log.sku = label_reviews.sku AND scored_at <= reviewed_at
    LEFT JOIN model_runs USING (model_id)
    WHERE category IS NOT NULL AND y_pred IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY scored_at DESC, request_id DESC) = 1
),
handovers AS (
    SELECT model_id, min(scored_at) AS handover_at,
           lag(model_id) OVER (ORDER BY min(scored_at), model_id) AS previous_model_id
    FROM scoring_log
    GROUP BY model_id
),
sides AS (
    SELECT handovers.*, category, name,
           answers.model_id = handovers.model_id AND scored_at < handover_at + INTERVAL 336 HOURS AS is_new,
           answers.model_id = previous_model_id AND scored_at >= handover_at - INTERVAL 336 HOURS
               AND scored_at < handover_at AS is_old
    FROM handovers LEFT JOIN answers ON answers.model_id IN (handovers.model_id, previous_model_id)
),
counts AS (
    SELECT model_id, handover_at, previous_model_id,
           count(*) FILTER (is_new AND name = category) AS a, count(*) FILTER (is_new AND name != category) AS b,
           count(*) FILTER (is_old AND name = category) AS c, count(*) FILTER (is_old AND name != category) AS d,
           count(*) FILTER ((is_new OR is_old) AND name IS NULL) AS unnamed_count
    FROM sides
    GROUP BY ALL
)
SELECT model_id, handover_at, a + b AS review_count, a / nullif(a + b, 0) AS accuracy, previous_model_id,
       c + d AS previous_review_count, c / nullif(c + d, 0) AS previous_accuracy, unnamed_count,
       CASE WHEN a + b > 0 AND c + d > 0 THEN coalesce(
           (a + b + c + d) * pow(a * d - b * c, 2) / nullif((a + b)::DOUBLE * (c + d) * (a + c) * (b + d), 0), 0
       ) END AS chi_square,
       chi_square > 3.841 AND accuracy < previous_accuracy AS roll_back
FROM counts
