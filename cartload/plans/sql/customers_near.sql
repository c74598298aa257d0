SELECT customer_id, customer_city, customer_state, lon, lat,
    2 * 6378100 * asin(least(1, sqrt(
        sin(radians(lat + 23.5505) / 2) ** 2
        + cos(radians(lat)) * cos(radians(-23.5505)) * sin(radians(lon + 46.6333) / 2) ** 2
    ))) AS distance_m
FROM clean_customers
WHERE CASE WHEN abs(lon) <= 180 AND abs(lat) <= 90 THEN distance_m <= 50000 END
ORDER BY distance_m, customer_id LIMIT 10
