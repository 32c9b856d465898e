-- uses: readings
WITH arrivals AS (
    SELECT
        make_timestamp(epoch_us(received_at))::DATE AS arrival_day,
        k.filled IS NULL AS keyless,
        line_no > min(line_no) OVER (PARTITION BY order_nr) AS repeats,
        d.day AS ordered_on
    FROM raw_orders
    LEFT JOIN readings k ON k.text = order_nr
    LEFT JOIN readings d ON d.text = order_date
)
SELECT
    arrival_day,
    count(*) AS row_count,
    count(*) FILTER (keyless) AS keyless_rows,
    count(*) FILTER (repeats AND NOT keyless) AS resent_rows,
    count(*) FILTER (ordered_on IS NULL) AS undated_rows,
    count(*) FILTER (arrival_day - ordered_on > 7) AS late_rows
FROM arrivals
GROUP BY arrival_day
