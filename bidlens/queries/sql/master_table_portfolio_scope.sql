-- The model's input with the price factor, the status date and the mean freight share taken over all bids.
-- uses: portfolio_price_factor as top_price_factor, master_table, bid_features, prepare_bid_headers
WITH aged AS (
    SELECT * EXCLUDE (bid_proposed_lag, bid_status_updated, bid_win_flag_updated),
           floor((epoch(as_of) - epoch(bid_proposeddate)) / 86400) AS lag,
           bid_status = 'P' AND lag > 90 AS is_stale
    FROM (SELECT *, (SELECT max(statusdate) FROM prepare_bid_headers) AS as_of FROM bid_features)
)
SELECT bidnumber, product, list_rev_wkly, list_rev_freight_wkly, marginal_cost_wkly, total_volume_wkly,
       comp_net_rev_wkly, target_high_rev_wkly, target_low_rev_wkly, comp_keyed_rev_wkly, comp_est_rev_wkly,
       targethigh_inc, targetlow_inc, target_high_incentive, prior_incentive, pct_new_vol, pct_rev_freight,
       pct_rev_freight - avg(pct_rev_freight) OVER () AS pct_rev_freight_centered,
       comp_incentive, major_competitor, true_density, billing_tier, pct_product_rev, mode_weight, product_mode,
       b.bid_list_rev_wkly, bid_comp_net_rev_wkly, bid_target_high_rev_wkly, bid_target_low_rev_wkly,
       bid_comp_est_rev_wkly, b.bid_prior_incentive, b.bid_product_concentration, b.bid_major_competitor,
       bid_comp_rev_keyed_flag, bid_comp_rev_keyed_higher_flag, bid_comp_rev_keyed_lower_flag,
       bid_status, bid_statusdate, bid_proposeddate, bid_region, bid_leadaccount, lag::BIGINT AS bid_proposed_lag,
       if(is_stale, 'R', bid_status) AS bid_status_updated, bid_win_flag,
       if(is_stale, '0', bid_win_flag) AS bid_win_flag_updated, b.bid_request_reason_descr, bid_wks_since_init
FROM master_table
JOIN aged AS b USING (bidnumber)
