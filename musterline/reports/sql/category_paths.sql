WITH RECURSIVE downwards AS (
    SELECT c.tenant_id, c.category_id,
           CASE WHEN c.parent_id IS NULL THEN 'rooted' ELSE 'orphaned' END AS tree_state,
           c.category_id AS top_id, 0 AS depth, coalesce(c.category_name, '') AS category_path
    FROM grp_category c
    ANTI JOIN grp_category p ON p.tenant_id = c.tenant_id AND p.category_id = c.parent_id
    UNION ALL
    SELECT c.tenant_id, c.category_id, tree_state, top_id, depth + 1,
           category_path || ' > ' || coalesce(c.category_name, '')
    FROM downwards p
    JOIN grp_category c ON p.tenant_id = c.tenant_id AND p.category_id = c.parent_id
)
SELECT tenant_id, category_id, coalesce(tree_state, 'looped') AS tree_state, top_id, depth,
       category_path
FROM grp_category
LEFT JOIN downwards USING (tenant_id, category_id)
