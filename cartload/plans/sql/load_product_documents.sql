SELECT product_id AS _id, * EXCLUDE row_no, TIMESTAMP '2019-02-01' AS created_at,
    TIMESTAMP '2019-02-01' AS updated_at
FROM clean_products
