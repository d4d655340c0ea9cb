WITH cells AS (
    SELECT row_id, category, feature_name, x::DOUBLE AS x
    FROM feature_rows UNPIVOT INCLUDE NULLS (x FOR feature_name IN (COLUMNS(* EXCLUDE (row_id, category))))
),
steps AS (
    SELECT feature_name,
           count(x) FILTER (category IS NOT NULL) OVER up AS a, count(x) FILTER (category IS NULL) OVER up AS b,
           count(x) FILTER (category IS NOT NULL) OVER whole AS n, count(x) FILTER (category IS NULL) OVER whole AS m
    FROM cells WINDOW up AS (PARTITION BY feature_name ORDER BY x), whole AS (PARTITION BY feature_name)
)
SELECT feature_name, n AS labeled_count, m AS unlabeled_count,
       max(abs(a / nullif(n, 0) - b / nullif(m, 0))) AS ks_statistic,
       1.358 * sqrt((n + m) / nullif(n * m, 0)) AS critical_value,
       coalesce(ks_statistic > critical_value, false) AS drifted
FROM steps
GROUP BY feature_name, n, m
