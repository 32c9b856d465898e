-- uses: clean_stores
SELECT row_number() OVER (ORDER BY store_id) AS store_key,
    store_id, title AS store_title, city, region
FROM clean_stores
