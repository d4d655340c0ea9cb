WITH texts AS (
    SELECT product_id,
           trim(arg_min(entry.value, place) FILTER (lower(entry.key) = 'net weight'), ' ') AS weight,
           trim(arg_min(entry.value, place) FILTER (lower(entry.key) = 'outer size'), ' ') AS size,
           trim(arg_min(entry.value, place) FILTER (lower(entry.key) = 'first listed'), ' ') AS day,
           trim(arg_min(entry.value, place) FILTER (lower(entry.key) = 'discontinued?'), ' ') AS flag
    FROM (SELECT product_id, unnest(details) AS entry, generate_subscripts(details, 1) AS place FROM products)
    GROUP BY product_id
),
matches AS (
    SELECT *, regexp_extract(weight, '(?i)^([0-9]+(?:\.[0-9]+)?) (g|grams|kg|oz|ounces|lb|pounds)$', ['n', 'unit'])
           AS w,
           regexp_extract(
               size, '(?i)^([0-9]+(?:\.[0-9]+)?) x ([0-9]+(?:\.[0-9]+)?) x ([0-9]+(?:\.[0-9]+)?) (cm|inches)(?:;|$)',
               ['a', 'b', 'c', 'unit']
           ) AS s
    FROM texts
)
SELECT product_id,
       try_cast(w.n AS DOUBLE) * CASE lower(w.unit) WHEN 'kg' THEN 1000 WHEN 'oz' THEN 28.349523125
           WHEN 'ounces' THEN 28.349523125
           WHEN 'lb' THEN 453.59237 WHEN 'pounds' THEN 453.59237 ELSE 1 END AS weight_grams,
       CASE WHEN s.unit <> '' THEN
           list_transform([s.a, s.b, s.c], lambda side: side::DOUBLE * if(lower(s.unit) = 'cm', 1, 2.54))
       END AS size_cm,
       CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(day AS DATE)
            WHEN regexp_full_match(day, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN try_strptime(day, '%B %d, %Y')::DATE
       END AS first_listed,
       CASE WHEN lower(flag) IN ('yes', 'true') THEN true
           WHEN lower(flag) IN ('no', 'false') THEN false END AS discontinued
FROM products LEFT JOIN matches USING (product_id)
