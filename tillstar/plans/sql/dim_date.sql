-- uses: clean_orders
WITH span AS (
    SELECT
        coalesce(min(order_date), make_timestamp(epoch_us(now()))::DATE) AS first_day,
        coalesce(max(order_date) - min(order_date), 0) + 1 AS days
    FROM clean_orders
),
numbered AS (SELECT first_day, unnest(range(1, days + 1)) AS date_key FROM span)
SELECT
    date_key,
    first_day + (date_key - 1)::INT AS full_date,
    year(full_date)::INT AS year,
    quarter(full_date)::INT AS quarter,
    month(full_date)::INT AS month,
    monthname(full_date) AS month_name,
    dayname(full_date) AS day_of_week
FROM numbered
