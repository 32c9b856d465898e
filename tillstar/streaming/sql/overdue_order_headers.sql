-- uses: readings
WITH lines AS (
    SELECT id AS order_id, make_timestamp(min(epoch_us(received_at))) AS first_line_at
    FROM raw_order_items JOIN readings ON text = order_nr
    WHERE id IS NOT NULL
    GROUP BY id
),
headers AS (
    SELECT id AS order_id, make_timestamp(min(epoch_us(received_at))) AS header_at
    FROM raw_orders JOIN readings ON text = order_nr
    GROUP BY id
)
SELECT * FROM lines LEFT JOIN headers USING (order_id)
WHERE header_at IS NULL OR header_at > first_line_at + INTERVAL 24 HOURS
