SELECT row_no, customer_id, customer_unique_id,
    CASE WHEN length(customer_zip_code_prefix) < 5 THEN lpad(customer_zip_code_prefix, 5, '0')
        ELSE customer_zip_code_prefix END AS customer_zip_code_prefix,
    lower(regexp_replace(customer_city, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
        AS customer_city,
    upper(regexp_replace(customer_state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
        AS customer_state,
    CASE WHEN signup_date SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
        THEN try_strptime(signup_date, '%Y-%m-%d %H:%M:%S')::DATE END AS signup_date,
    CASE WHEN lon SIMILAR TO ' *[+-]?\d{1,9}(\.\d+)? *'
        THEN lon::DOUBLE END AS lon,
    CASE WHEN lat SIMILAR TO ' *[+-]?\d{1,9}(\.\d+)? *'
        THEN lat::DOUBLE END AS lat
FROM raw_customers
QUALIFY row_no = min(row_no) OVER (PARTITION BY customer_id)
