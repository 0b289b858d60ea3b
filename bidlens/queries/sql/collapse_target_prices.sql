-- Each group's guidance at the highest factor of its whole bid.
-- uses: top_price_factor
SELECT nvp_bid_nr, svc_grp_nr,
       max(cpe_etm_rpp_a) AS cpe_etm_rpp_a, max(svc_grp_trg_pse_a) AS svc_grp_trg_pse_a,
       max(svc_trg_low_rng_a) AS svc_trg_low_rng_a, max(svc_trg_hi_rng_a) AS svc_trg_hi_rng_a
FROM top_price_factor
GROUP BY ALL
