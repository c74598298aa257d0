-- Every field of the seven exports, even of an empty one.
SELECT 'orders' AS table_name, name AS column_name
FROM (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE row_no)) FROM raw_orders) ON COLUMNS(*))
UNION ALL
SELECT 'customers' AS table_name, name AS column_name
FROM (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE row_no)) FROM raw_customers) ON COLUMNS(*))
UNION ALL
SELECT 'products' AS table_name, name AS column_name
FROM (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE row_no)) FROM raw_products) ON COLUMNS(*))
UNION ALL
SELECT 'order_items' AS table_name, name AS column_name
FROM (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE row_no)) FROM raw_order_items) ON COLUMNS(*))
UNION ALL
SELECT 'reviews' AS table_name, name AS column_name
FROM (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE row_no)) FROM raw_reviews) ON COLUMNS(*))
UNION ALL
SELECT 'payments' AS table_name, name AS column_name
FROM (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE row_no)) FROM raw_payments) ON COLUMNS(*))
UNION ALL
SELECT 'sellers' AS table_name, name AS column_name
FROM (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE row_no)) FROM raw_sellers) ON COLUMNS(*))
