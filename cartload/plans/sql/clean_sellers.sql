SELECT row_no, seller_id,
    CASE WHEN length(seller_zip_code_prefix) < 5 THEN lpad(seller_zip_code_prefix, 5, '0')
        ELSE seller_zip_code_prefix END AS seller_zip_code_prefix,
    lower(regexp_replace(seller_city, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
        AS seller_city,
    upper(regexp_replace(seller_state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
        AS seller_state
FROM raw_sellers
QUALIFY row_no = min(row_no) OVER (PARTITION BY seller_id)
