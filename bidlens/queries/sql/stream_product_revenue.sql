-- Volume and revenue per bid and product, over the distinct service group rows.
-- uses: classified_groups
SELECT nvp_bid_nr, product, count(*) AS line_count, sum(bid_own_pjt_wvl_qy) AS volume, sum(revenue) AS list_rev
FROM (SELECT DISTINCT * FROM classified_groups WHERE is_modelled)
GROUP BY ALL
