-- uses: judged_stores
SELECT store_id, title, city, region FROM judged_stores WHERE fault IS NULL
