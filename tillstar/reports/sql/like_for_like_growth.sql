-- uses: sales
WITH months AS (
    SELECT region, store_id, month_start, coalesce(sum(line_total), 0) AS amount,
        last_day(month_start) > latest_date AS is_partial, day(latest_date) AS latest_day
    FROM sales
    WHERE store_id IS NOT NULL AND month_start IS NOT NULL
    GROUP BY ALL
),
both_years AS (
    SELECT this.*, coalesce(sum(earlier.line_total), 0) AS earlier_amount
    FROM months this
    JOIN sales earlier ON earlier.store_id = this.store_id
        AND earlier.month_start + INTERVAL 1 YEAR = this.month_start
    WHERE NOT this.is_partial OR day(earlier.full_date) <= this.latest_day
    GROUP BY ALL
),
compared AS (
    SELECT
        region, month_start, count(*) AS store_count,
        sum(amount)::DECIMAL(20, 2) AS revenue,
        sum(earlier_amount)::DECIMAL(20, 2) AS prior_year_revenue,
        is_partial
    FROM both_years
    GROUP BY ALL
)
SELECT * EXCLUDE (is_partial),
    if(prior_year_revenue > 0, (revenue - prior_year_revenue) / prior_year_revenue, NULL) AS growth,
    is_partial
FROM compared
