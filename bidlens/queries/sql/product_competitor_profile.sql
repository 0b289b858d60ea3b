-- Competitor share, flags and discounts per bid and product.
-- uses: product_totals, revenue_lines
WITH rivals AS (
    SELECT bidnumber, product,
           sum(revenue) FILTER (competitor = 'FedEx') AS main_rev,
           sum(revenue) FILTER (competitor = 'Other') AS other_rev
    FROM revenue_lines
    GROUP BY ALL
),
discounts AS (
    SELECT *,
           1 - comp_net_rev_wkly / nullif(list_rev_freight_wkly, 0) AS net_discount,
           1 - comp_keyed_rev_wkly / nullif(list_rev_freight_wkly, 0) AS keyed_discount
    FROM product_totals
)
SELECT bidnumber, product,
       coalesce(main_rev, 0) / nullif(list_rev_wkly, 0) AS pct_fedex,
       if(pct_fedex > 0.95 + 1e-9, 1, 0) AS comp_fedex,
       if(pct_fedex < 0.2 - 1e-9, 1, 0) AS comp_3rdparty,
       if(net_discount < 0, 0, net_discount) AS comp_incentive,
       if(comp_keyed_rev_wkly > 1e-9, 1, 0) AS comp_ae_keyed_flag,
       if(comp_ae_keyed_flag = 1, if(keyed_discount < 0, 0, keyed_discount), NULL) AS comp_ae_keyed_incentive,
       CASE WHEN other_rev > main_rev + 1e-9 THEN 'Other'
            WHEN main_rev IS NOT NULL THEN 'FedEx'
            WHEN other_rev IS NOT NULL THEN 'Other' END AS major_competitor
FROM discounts
JOIN rivals USING (bidnumber, product)
