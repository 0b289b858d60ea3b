-- The model's input with real weight and zone shares.
-- uses: master_table, zone_weight_profile
SELECT m.bidnumber, m.product, list_rev_wkly, total_volume_wkly, prior_incentive,
       z.* EXCLUDE (bidnumber, product),
       bid_list_rev_wkly, bid_prior_incentive, bid_product_concentration, bid_major_competitor,
       bid_request_reason_descr
FROM master_table AS m
LEFT JOIN zone_weight_profile AS z ON z.bidnumber = m.bidnumber AND z.product = m.product
