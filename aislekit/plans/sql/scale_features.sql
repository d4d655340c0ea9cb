WITH cells AS (
    SELECT row_id, category, feature_name, x::DOUBLE AS x
    FROM feature_rows UNPIVOT INCLUDE NULLS (x FOR feature_name IN (COLUMNS(* EXCLUDE (row_id, category))))
),
figures AS (
    SELECT feature_name, avg(x) AS mean, stddev_samp(x) AS deviation
    FROM cells WHERE category IS NOT NULL GROUP BY feature_name HAVING min(x) < max(x)
)
SELECT row_id,
       list(
           coalesce((x - mean) / deviation, 0)
           ORDER BY list_position(['price', 'details', 'title', 'features', 'desc'], split_part(feature_name, '_', 1)),
                    try_cast(split_part(feature_name, '_', -1) AS INT)
       ) AS scaled,
       bool_or(feature_name = 'price_log_norm' AND x IS NULL) AS price_missing
FROM cells LEFT JOIN figures USING (feature_name)
GROUP BY row_id
