-- uses: features, nodes
WITH RECURSIVE walk AS (
    SELECT id, tree_id, 0 AS node FROM (SELECT DISTINCT id FROM features), forest_trees
    UNION ALL
    SELECT id, tree_id, if(value <= cut, lower_node, upper_node)
    FROM walk JOIN nodes USING (tree_id, node) JOIN features USING (id, feature)
)
SELECT model_id, id, avg(stayers / (stayers + leavers)) AS probability_0,
    avg(leavers / (stayers + leavers)) AS probability
FROM walk JOIN nodes USING (tree_id, node)
WHERE lower_node = -1
GROUP BY model_id, id
