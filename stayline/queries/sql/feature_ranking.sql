-- uses: weights, nodes, measures, categories
WITH impurities AS (
    SELECT *, stayers + leavers AS size, leavers / size AS p,
        size * CASE WHEN criterion = 'gini' THEN 2 * p * (1 - p) WHEN p IN (0, 1) THEN 0
            ELSE -p * log2(p) - (1 - p) * log2(1 - p) END AS impurity
    FROM nodes
), shares AS (
    SELECT parent.model_id, parent.tree_id, parent.feature, sum(parent.impurity - low.impurity - high.impurity) AS gain,
        sum(gain) OVER (PARTITION BY parent.tree_id) AS total
    FROM impurities AS parent
    JOIN impurities AS low ON (low.tree_id, low.node) = (parent.tree_id, parent.lower_node)
    JOIN impurities AS high ON (high.tree_id, high.node) = (parent.tree_id, parent.upper_node)
    GROUP BY parent.model_id, parent.tree_id, parent.feature
    QUALIFY total > 1e-9
), importances AS (
    SELECT 'logistic' AS model_kind, model_id, feature, weight AS importance FROM weights
    UNION ALL
    SELECT 'forest', model_id, feature, coalesce(sum(gain / total) / any_value(trees), 0)
    FROM (SELECT DISTINCT model_id FROM forest_trees)
    JOIN (SELECT feature FROM measures UNION ALL SELECT feature || '_churn' FROM categories) ON true
    LEFT JOIN shares USING (model_id, feature)
    LEFT JOIN (SELECT model_id, count(DISTINCT tree_id) AS trees FROM shares GROUP BY model_id) USING (model_id)
    GROUP BY model_id, feature
)
SELECT *, (row_number() OVER (PARTITION BY model_kind, model_id ORDER BY round(importance, 12) DESC, feature))::INTEGER
    AS importance_rank
FROM importances
