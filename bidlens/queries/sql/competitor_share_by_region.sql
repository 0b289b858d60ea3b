-- Bids and revenue against each carrier, by region and product.
-- uses: classified_groups, sales_territory
SELECT region, product, cpe_crr_nr,
       if(cpe_crr_nr IN (15, 16, 60, 83), 'FedEx', 'Other') AS competitor,
       count(DISTINCT nvp_bid_nr) AS bid_count, sum(revenue) AS list_rev,
       list_rev / sum(list_rev) OVER (PARTITION BY region, product) AS revenue_share
FROM classified_groups
LEFT JOIN sales_territory USING (nvp_bid_nr)
WHERE product IS NOT NULL AND revenue > 0
GROUP BY region, product, cpe_crr_nr
