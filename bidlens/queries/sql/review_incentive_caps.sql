-- Each band's cap against the discounts of the won bids in it.
-- uses: product_incentive_ratios, product_incentive_caps
WITH observed AS (
    SELECT product, min_list_rev_wkly, targetlow_inc
    FROM product_incentive_ratios
    JOIN product_incentive_caps USING (bidnumber, product)
    JOIN bids ON nvp_bid_nr = bidnumber
    WHERE nvp_bid_sts_cd IN ('A', 'C', 'O')
)
SELECT product, min_list_rev_wkly, off_inc_cap,
       count(targetlow_inc) AS won_count,
       count(*) FILTER (targetlow_inc > off_inc_cap + 1e-9) AS over_cap,
       quantile_cont(targetlow_inc, 0.75) AS observed_p75,
       max(observed_p75) OVER (PARTITION BY product ORDER BY min_list_rev_wkly) AS proposed_cap
FROM incentive_caps
LEFT JOIN observed USING (product, min_list_rev_wkly)
GROUP BY product, min_list_rev_wkly, off_inc_cap
