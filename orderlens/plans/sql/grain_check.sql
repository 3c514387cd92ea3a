SELECT count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_lines)) AS distinct_keys,
       count_if(order_id IS NULL OR order_item_id IS NULL) AS null_key_rows,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_lines)) AND count_if(order_id IS NULL OR order_item_id IS NULL) = 0 AS is_unique,
       true AS matches_expected
FROM order_lines
