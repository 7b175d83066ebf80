-- uses: order_funnel
WITH stages AS (
    SELECT unnest(range(1, 5)) AS stage_no,
           unnest(['created', 'approved', 'shipped', 'delivered']) AS stage,
           unnest([sum(orders_created), sum(orders_approved), sum(orders_shipped),
                   sum(orders_delivered)])::BIGINT AS reached,
           sum(orders_created) AS created
    FROM order_funnel
)
SELECT stage_no, stage, coalesce(reached, 0) AS orders, 100 * orders / created AS pct_of_created,
       lag(orders) OVER (ORDER BY stage_no) - orders AS lost_orders,
       100 * lost_orders / created AS lost_pct
FROM stages
