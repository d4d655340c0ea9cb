WITH RECURSIVE latest AS (
    SELECT model_id, class_names FROM model_runs
    WHERE regexp_full_match(model_id, '[0-9]{8}_[0-9]{6}')
    ORDER BY model_id DESC LIMIT 1
),
cells AS (
    SELECT row_id, category, feature_name, x::DOUBLE AS x
    FROM feature_rows UNPIVOT INCLUDE NULLS (x FOR feature_name IN (COLUMNS(* EXCLUDE (row_id, category))))
),
tree_nodes AS (
    SELECT tree_id, class_index, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes, recursive := true)
    FROM model_trees JOIN latest USING (model_id)
),
walk AS (
    SELECT row_id, tree_id, place FROM feature_rows, tree_nodes WHERE category IS NULL AND place = 0
    UNION ALL
    SELECT walk.row_id, tree_id, CASE WHEN x IS NULL THEN if_null WHEN x < threshold THEN if_less ELSE if_not END
    FROM walk JOIN tree_nodes USING (tree_id, place)
    JOIN cells ON cells.row_id = walk.row_id AND feature_name = feature
),
margins AS (
    SELECT row_id, class_index, sum(leaf) AS margin, exp(margin) / sum(exp(margin)) OVER (PARTITION BY row_id) AS p
    FROM walk JOIN tree_nodes USING (tree_id, place)
    WHERE feature IS NULL
    GROUP BY row_id, class_index
),
scored AS (
    SELECT row_id, first(class_index ORDER BY margin DESC, class_index) AS y_pred,
           list(p ORDER BY class_index) AS y_proba
    FROM margins GROUP BY row_id
)
SELECT row_id, class_names[y_pred + 1] AS category, y_pred, y_proba FROM scored, latest
