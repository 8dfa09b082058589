SELECT DISTINCT tenant_id, group_id, group_name AS old_name, wanted_name AS new_name
FROM near_misses
QUALIFY NOT unit_has_group
    AND count(DISTINCT wanted_name) OVER (PARTITION BY tenant_id, group_id) = 1
    AND count(DISTINCT group_id) OVER (PARTITION BY tenant_id, wanted_name) = 1
