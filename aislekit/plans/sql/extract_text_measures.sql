WITH pieces AS (
    SELECT product_id, unnest(texts) AS text, generate_subscripts(texts, 1) AS place
    FROM (SELECT product_id, list_concat([title], features, description) AS texts FROM products)
),
matches AS (
    SELECT product_id, place,
           regexp_extract(
               text, '(?:^|[^A-Za-z0-9.])([0-9]+(?:\.[0-9]+)?) ?((?i:g|kg|oz|ounces|lb|pounds))(?:$|[^A-Za-z0-9])',
               ['n', 'unit']
           ) AS weight,
           regexp_extract(
               text,
               '(?:^|[^A-Za-z0-9.])([0-9]+(?:\.[0-9]+)?) ?[xX] ?([0-9]+(?:\.[0-9]+)?) ?[xX] ?([0-9]+(?:\.[0-9]+)?)'
                   || ' ?((?i:cm|inches))(?:$|[^A-Za-z0-9])',
               ['a', 'b', 'c', 'unit']
           ) AS size,
           list_transform(regexp_extract_all(text, '[A-Za-z0-9]+'), lambda word: lower(word)) AS words
    FROM pieces
),
firsts AS (
    SELECT product_id, arg_min(weight, place) FILTER (weight.unit <> '') AS w,
           arg_min(size, place) FILTER (size.unit <> '') AS s, flatten(list(coalesce(words, []))) AS words
    FROM matches GROUP BY product_id
)
SELECT product_id,
       w.n::DOUBLE * CASE lower(w.unit) WHEN 'kg' THEN 1000 WHEN 'oz' THEN 28.349523125 WHEN 'ounces' THEN 28.349523125
           WHEN 'lb' THEN 453.59237 WHEN 'pounds' THEN 453.59237 ELSE 1 END AS weight_grams,
       CASE WHEN s.unit <> '' THEN
           list_transform([s.a, s.b, s.c], lambda side: side::DOUBLE * if(lower(s.unit) = 'cm', 1, 2.54))
       END AS size_cm,
       list_filter(
           ['aluminum', 'ceramic', 'cotton', 'glass', 'leather', 'nylon', 'plastic', 'rubber', 'steel', 'wood'],
           lambda material: list_contains(words, material)
       ) AS materials
FROM firsts
