-- Each bid's revenue and costs at its target prices.
-- uses: latest_target_prices
SELECT nvp_bid_nr, count(*) AS line_count,
       sum(bid_own_pjt_wvl_qy * svc_grp_trg_pse_a) AS target_rev,
       sum(bid_own_pjt_wvl_qy * bid_mrg_cpp_a) AS marginal_cost,
       sum(bid_own_pjt_wvl_qy * bid_fa_cpp_a) AS full_cost,
       full_cost / nullif(target_rev, 0) AS operating_ratio,
       count(*) FILTER (svc_trg_low_rng_a < bid_mrg_cpp_a) AS lines_below_cost
FROM service_groups
JOIN latest_target_prices USING (nvp_bid_nr, svc_grp_nr)
WHERE bid_own_pjt_wvl_qy > 0 AND svc_grp_trg_pse_a + bid_mrg_cpp_a + bid_fa_cpp_a IS NOT NULL
GROUP BY nvp_bid_nr
