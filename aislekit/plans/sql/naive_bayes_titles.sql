WITH labeled AS (
    SELECT category, regexp_extract_all(lower(coalesce(title, '')), '[\p{L}\p{N}]+') AS terms
    FROM products WHERE category IS NOT NULL
),
uses AS (SELECT category, term, count(*) AS n FROM (SELECT category, unnest(terms) AS term FROM labeled) GROUP BY ALL),
classes AS (
    SELECT category, count(*) / (SELECT count(*) FROM labeled) AS prior,
           sum(len(terms)) + (SELECT count(DISTINCT term) FROM uses) AS mass
    FROM labeled GROUP BY category
),
titles AS (SELECT DISTINCT listing_id, title FROM listings),
known AS (
    SELECT * FROM (SELECT listing_id, unnest(regexp_extract_all(lower(title), '[\p{L}\p{N}]+')) AS term FROM titles)
    SEMI JOIN uses USING (term)
),
scores AS (
    SELECT listing_id, category, count(term)::INT AS known_terms,
           ln(prior) + sum(if(term IS NULL, 0, ln((coalesce(n, 0) + 1) / mass))) AS score
    FROM (SELECT * FROM titles, classes) LEFT JOIN known USING (listing_id) LEFT JOIN uses USING (category, term)
    GROUP BY listing_id, category, prior
),
odds AS (SELECT *, exp(score - max(score) OVER (PARTITION BY listing_id)) AS relative FROM scores)
SELECT listing_id, known_terms, min(category) FILTER (relative >= 1 - 1e-9) AS predicted,
       1 / sum(relative) AS confidence
FROM odds
GROUP BY ALL
