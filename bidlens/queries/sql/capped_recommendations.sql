-- Each recommendation held to its product's cap.
-- uses: final_recommendations, product_incentive_caps, classified_groups
SELECT nvp_bid_nr, svc_grp_nr, g.product, incentive_freight, off_inc_cap,
       if(incentive_freight > off_inc_cap, off_inc_cap, incentive_freight) AS capped_incentive,
       (incentive_freight > off_inc_cap) IS TRUE AS was_capped
FROM final_recommendations
LEFT JOIN (SELECT nvp_bid_nr, svc_grp_nr, min(product) AS product FROM classified_groups GROUP BY ALL) AS g
    USING (nvp_bid_nr, svc_grp_nr)
LEFT JOIN product_incentive_caps AS c ON c.bidnumber = nvp_bid_nr AND c.product = g.product
