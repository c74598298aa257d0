SELECT row_no, product_id,
    coalesce(product_category_name, 'sem_categoria') AS product_category_name,
    CASE WHEN product_name_lenght SIMILAR TO ' *[+-]?\d{1,9}(\.\d+)? *'
        THEN trunc(product_name_lenght::DECIMAL(38, 25))::INTEGER ELSE 0 END AS product_name_lenght,
    CASE WHEN product_description_lenght SIMILAR TO ' *[+-]?\d{1,9}(\.\d+)? *'
        THEN trunc(product_description_lenght::DECIMAL(38, 25))::INTEGER ELSE 0
    END AS product_description_lenght,
    CASE WHEN product_photos_qty SIMILAR TO ' *[+-]?\d{1,9}(\.\d+)? *'
        THEN trunc(product_photos_qty::DECIMAL(38, 25))::INTEGER ELSE 0 END AS product_photos_qty,
    CASE WHEN product_weight_g SIMILAR TO ' *[+-]?\d{1,9}(\.\d+)? *'
        THEN trunc(product_weight_g::DECIMAL(38, 25))::INTEGER ELSE 0 END AS product_weight_g,
    CASE WHEN product_length_cm SIMILAR TO ' *[+-]?\d{1,9}(\.\d+)? *'
        THEN trunc(product_length_cm::DECIMAL(38, 25))::INTEGER ELSE 0 END AS product_length_cm,
    CASE WHEN product_height_cm SIMILAR TO ' *[+-]?\d{1,9}(\.\d+)? *'
        THEN trunc(product_height_cm::DECIMAL(38, 25))::INTEGER ELSE 0 END AS product_height_cm,
    CASE WHEN product_width_cm SIMILAR TO ' *[+-]?\d{1,9}(\.\d+)? *'
        THEN trunc(product_width_cm::DECIMAL(38, 25))::INTEGER ELSE 0 END AS product_width_cm
FROM raw_products
QUALIFY row_no = min(row_no) OVER (PARTITION BY product_id)
