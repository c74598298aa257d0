-- Every cell of the seven exports.
SELECT 'orders' AS table_name, row_no, column_name, value
FROM raw_orders UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'customers' AS table_name, row_no, column_name, value
FROM raw_customers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'products' AS table_name, row_no, column_name, value
FROM raw_products UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'order_items' AS table_name, row_no, column_name, value
FROM raw_order_items UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'reviews' AS table_name, row_no, column_name, value
FROM raw_reviews UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'payments' AS table_name, row_no, column_name, value
FROM raw_payments UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'sellers' AS table_name, row_no, column_name, value
FROM raw_sellers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
