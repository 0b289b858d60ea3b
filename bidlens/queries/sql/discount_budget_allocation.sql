-- The budget shared out at one level, found by filling the products in order of their room.
-- uses: product_totals, product_incentive_ratios, product_incentive_caps
WITH eligible AS (
    SELECT bidnumber, product, list_rev_freight_wkly, greatest(off_inc_cap - targethigh_inc, 0) AS room
    FROM product_totals
    JOIN product_incentive_ratios USING (bidnumber, product)
    JOIN product_incentive_caps USING (bidnumber, product)
    WHERE list_rev_freight_wkly > 0 AND targethigh_inc IS NOT NULL AND off_inc_cap IS NOT NULL
),
levels AS (
    SELECT room,
           (0.02 * sum(freight) OVER () - sum(freight * room) OVER (ORDER BY room) + freight * room)
               / sum(freight) OVER (ORDER BY room DESC) AS level
    FROM (SELECT room, sum(list_rev_freight_wkly) AS freight FROM eligible GROUP BY room)
)
SELECT *, least(room, (SELECT arg_min(level, room) FROM levels WHERE level <= room)) AS extra_incentive
FROM eligible
