SELECT model_id, tree_id, criterion, generate_subscripts(threshold, 1) - 1 AS node,
    unnest(split_feature) AS feature, unnest(threshold) AS cut, unnest(left_child) AS lower_node,
    unnest(right_child) AS upper_node, unnest(n_existing) AS stayers, unnest(n_attrited) AS leavers
FROM forest_trees
