-- The first row per line id. `fault` is null on the rows that are kept.
-- uses: readings, judged_products
WITH catalogue AS (
    SELECT match_text, arg_max(product_id, line_no) AS product_id
    FROM judged_products WHERE fault IS NULL GROUP BY match_text
),
typed AS (
    SELECT
        line_no, k.id AS item_id, item, o.id AS order_id, c.product_id,
        coalesce(t.stripped, '') AS product_text, t.title_key,
        if(q.filled IS NULL, 1, TRY_CAST(q.whole AS INT)) AS quantity, qty,
        q.filled IS NULL AS quantity_is_default, p.amount AS price, received_at,
        CASE
            WHEN k.id IS NULL THEN ['unreadable', 'item', item]
            WHEN o.filled IS NULL THEN ['missing', 'order_nr', order_nr]
            WHEN o.id IS NULL THEN ['unreadable', 'order_nr', order_nr]
            WHEN quantity IS NULL THEN ['unreadable', 'qty', qty]
            WHEN p.filled IS NOT NULL AND p.amount IS NULL THEN ['unreadable', 'price', i.price]
        END AS bad_value
    FROM raw_order_items i
    JOIN readings k ON k.text = i.item
    LEFT JOIN readings o ON o.text = i.order_nr
    LEFT JOIN readings t ON t.text = i.product
    LEFT JOIN readings q ON q.text = i.qty
    LEFT JOIN readings p ON p.text = i.price
    LEFT JOIN catalogue c ON c.match_text = t.filled
    WHERE k.filled IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY item)
)
SELECT
    *,
    quantity * price::DECIMAL(28, 2) AS exact_total,
    coalesce(bad_value, CASE
        WHEN line_no > min(line_no) FILTER (bad_value IS NULL) OVER (PARTITION BY item_id)
        THEN ['duplicate_key', 'item', item] END) AS fault
FROM typed
