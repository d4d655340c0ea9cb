WITH cells AS (
    SELECT row_id, category, feature_name, x::DOUBLE AS x
    FROM feature_rows UNPIVOT INCLUDE NULLS (x FOR feature_name IN (COLUMNS(* EXCLUDE (row_id, category))))
),
figures AS (
    SELECT feature_name AS column_name,
           count(x)::DOUBLE AS "count", (count(*) - count(x))::DOUBLE AS null_count,
           avg(x) AS mean, stddev_samp(x) AS std, min(x) AS "min", max(x) AS "max",
           list(x ORDER BY x NULLS LAST)[floor((count(x) - 1) * 0.25 + 1.5)::BIGINT] AS "25%",
           list(x ORDER BY x NULLS LAST)[floor((count(x) - 1) * 0.50 + 1.5)::BIGINT] AS "50%",
           list(x ORDER BY x NULLS LAST)[floor((count(x) - 1) * 0.75 + 1.5)::BIGINT] AS "75%"
    FROM cells GROUP BY feature_name
)
SELECT column_name, statistic, value
FROM figures UNPIVOT INCLUDE NULLS (value FOR statistic IN (COLUMNS(* EXCLUDE (column_name))))
