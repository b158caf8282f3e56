-- Both dimensions in one keyed shape.
SELECT 'dim_stores' AS dim_table, store_id AS key, city AS label, region AS grp, CAST(NULL AS DECIMAL(18,2)) AS price, added_at FROM outlets
UNION ALL
SELECT 'dim_menu_items', item_id, item_name, category, price, CAST(NULL AS TIMESTAMPTZ) FROM menu
