WITH lists AS (
    SELECT product_id, title, list_transform([features, description], lambda entries: regexp_replace(
        regexp_replace(
            if(entries IS NULL, NULL, coalesce(array_to_string(entries, ' '), '')),
            '[^\p{L}\p{N}_\t-\r\x1c-\x20\x{85}\p{Z}.,;:!?''"-]', ' ', 'g'
        ),
        '^[\t-\r\x1c-\x20\x{85}\p{Z}]+|[\t-\r\x1c-\x20\x{85}\p{Z}]+$', '', 'g'
    )) AS cleaned
    FROM products
)
SELECT product_id, title, cleaned[1] AS features_concat, cleaned[2] AS description_concat FROM lists
