-- The model's input in the model's declared types.
-- uses: master_table, bid_features
SELECT bidnumber, product, list_rev_wkly, prior_incentive,
       comp_fedex::VARCHAR AS comp_fedex, comp_3rdparty::VARCHAR AS comp_3rdparty,
       comp_ae_keyed_flag::BIGINT AS comp_ae_keyed_flag,
       density_sum, true_density, billing_tier, bidnumberproduct,
       NULL::DOUBLE AS "44_pct", NULL::DOUBLE AS "45_pct",
       off_net_rev_wkly::DOUBLE AS off_net_rev_wkly, overall_incentive, incentive_freight,
       act_rev_wkly::DOUBLE AS act_rev_wkly, act_vol_wkly::DOUBLE AS act_vol_wkly,
       b.bid_list_rev_wkly,
       bid_dom_gnd_centric_flag::BIGINT AS bid_dom_gnd_centric_flag,
       bid_dom_air_centric_flag::BIGINT AS bid_dom_air_centric_flag,
       bid_dom_gnd_resi_usps_centric_flag::BIGINT AS bid_dom_gnd_resi_usps_centric_flag,
       bid_imp_exp_centric_flag::BIGINT AS bid_imp_exp_centric_flag,
       bid_comp_fedex::BIGINT AS bid_comp_fedex, bid_comp_3rdparty::BIGINT AS bid_comp_3rdparty,
       strftime(bid_statusdate, '%Y-%m-%d %H:%M:%S') AS bid_statusdate,
       strftime(bid_proposeddate, '%Y-%m-%d %H:%M:%S') AS bid_proposeddate,
       strftime(bid_initiationdate, '%Y-%m-%d %H:%M:%S') AS bid_initiationdate,
       bid_region::VARCHAR AS bid_region, bid_district::VARCHAR AS bid_district,
       bid_proposed_lag::DOUBLE AS bid_proposed_lag,
       bid_proposalbid_flag::VARCHAR AS bid_proposalbid_flag, bid_month_of_bid::VARCHAR AS bid_month_of_bid,
       NULL::DOUBLE AS "47_pct", NULL::DOUBLE AS "48_pct",
       NULL::INTEGER AS bid_crossware_flag, NULL::VARCHAR AS bid_pld_flag
FROM master_table
JOIN bid_features AS b USING (bidnumber)
