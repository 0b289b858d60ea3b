-- Each deepest discount beside its peers' median and ninth decile.
-- uses: product_incentive_ratios
SELECT bidnumber, product, nvp_bid_cgy_typ_cd AS category_code, targetlow_inc,
       count(*) OVER peers AS peer_count,
       quantile_cont(targetlow_inc, 0.5) OVER peers AS peer_median,
       quantile_cont(targetlow_inc, 0.9) OVER peers AS peer_p90,
       targetlow_inc > peer_p90 + 1e-9 AS is_generous
FROM product_incentive_ratios
LEFT JOIN bids ON nvp_bid_nr = bidnumber
WHERE targetlow_inc IS NOT NULL
WINDOW peers AS (PARTITION BY product, nvp_bid_cgy_typ_cd)
