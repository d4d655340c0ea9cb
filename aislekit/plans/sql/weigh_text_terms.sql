WITH texts AS (
    SELECT product_id, unnest(['title', 'features', 'description']) AS text_field,
           unnest([title, array_to_string(features, ' '), array_to_string(description, ' ')]) AS text
    FROM products
)
SELECT product_id, text_field, term, count(*)::INT AS term_count,
       count(*) * ln((SELECT count(*) + 1 FROM products) / (count(*) OVER (PARTITION BY text_field, term) + 1))
           AS weight
FROM (SELECT product_id, text_field, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS term FROM texts)
GROUP BY product_id, text_field, term
