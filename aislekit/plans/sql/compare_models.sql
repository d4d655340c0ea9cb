WITH successions AS (
    SELECT model_id, lag(model_id) OVER (ORDER BY model_id) AS previous_model_id
    FROM holdout_predictions GROUP BY model_id QUALIFY previous_model_id IS NOT NULL
),
shared AS (
    SELECT a.model_id, b.model_id AS previous_model_id, a.y_pred = a.y_test AS new_right,
           b.y_pred = b.y_test AS old_right
    FROM holdout_predictions AS a JOIN holdout_predictions AS b USING (product_id)
)
SELECT model_id, previous_model_id, count(new_right) AS shared_rows,
       count(*) FILTER (new_right AND old_right) AS both_right,
       count(*) FILTER (new_right AND NOT old_right) AS only_new_right,
       count(*) FILTER (NOT new_right AND old_right) AS only_old_right,
       count(*) FILTER (NOT new_right AND NOT old_right) AS both_wrong,
       (only_new_right - only_old_right) / nullif(shared_rows, 0) AS accuracy_gain,
       pow(only_new_right - only_old_right, 2) / greatest(only_new_right + only_old_right, 1) AS chi_square,
       only_new_right > only_old_right AND chi_square > 3.841 AS promote
FROM successions LEFT JOIN shared USING (model_id, previous_model_id)
GROUP BY model_id, previous_model_id
