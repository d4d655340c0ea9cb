WITH RECURSIVE chain AS (
    SELECT category, category AS reached, 0 AS hops FROM taxonomy
    UNION ALL
    SELECT chain.category, merged_into, hops + 1
    FROM chain JOIN taxonomy ON taxonomy.category = reached
    WHERE merged_into IS NOT NULL AND hops < (SELECT count(*) FROM taxonomy)
),
ends AS (SELECT * FROM chain WHERE reached NOT IN (SELECT category FROM taxonomy WHERE merged_into IS NOT NULL)),
verdicts AS (
    SELECT sku, category AS verdict FROM label_reviews
    WHERE category IS NOT NULL AND sku <> ''
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY reviewed_at DESC, review_id DESC) = 1
),
examples AS (
    SELECT coalesce(verdict, products.category) AS label,
           verdict IS NOT NULL AND verdict IS DISTINCT FROM products.category AS reviewed
    FROM products LEFT JOIN verdicts USING (sku)
    UNION ALL
    SELECT verdict, true FROM verdicts SEMI JOIN listings USING (sku) ANTI JOIN products USING (sku)
),
counts AS (
    SELECT coalesce(reached, label) AS name, count(*) AS example_count, count(*) FILTER (reviewed) AS from_reviews
    FROM examples LEFT JOIN ends ON ends.category = label
    WHERE label IS NOT NULL
    GROUP BY name
),
latest AS (
    SELECT class_names FROM model_runs WHERE regexp_full_match(model_id, '[0-9]{8}_[0-9]{6}')
    ORDER BY model_id DESC LIMIT 1
),
known AS (SELECT unnest(class_names) AS name FROM latest)
SELECT counts.name AS category, example_count, from_reviews, known.name IS NOT NULL AS in_model,
       CASE WHEN example_count < 300 THEN 'collect_examples' WHEN in_model THEN 'keep' ELSE 'add_to_model' END AS advice
FROM counts LEFT JOIN known ON known.name = counts.name
