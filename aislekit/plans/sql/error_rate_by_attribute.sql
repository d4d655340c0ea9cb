WITH present AS (
    SELECT DISTINCT product_id, 'details_' || regexp_replace(lower(entry.key), '[^a-z0-9]', '_', 'g') AS attribute
    FROM (SELECT product_id, unnest(details) AS entry FROM products)
    WHERE entry.value IS NOT NULL
),
used AS (
    SELECT model_id, product_id, (y_pred <> y_test)::INT AS wrong, avg(wrong) OVER (PARTITION BY model_id) AS overall
    FROM holdout_predictions SEMI JOIN products USING (product_id)
)
SELECT model_id, attribute, count(*) AS row_count, sum(wrong)::BIGINT AS error_count, avg(wrong) AS error_rate,
       avg(wrong) / nullif(overall, 0) AS lift
FROM used JOIN present USING (product_id)
GROUP BY model_id, attribute, overall
