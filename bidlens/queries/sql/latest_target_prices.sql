-- Each group's guidance at its own highest factor.
WITH ranked AS (
    SELECT *,
           max(trg_pse_fcr_nr) OVER (PARTITION BY nvp_bid_nr, svc_grp_nr) AS group_top,
           max(trg_pse_fcr_nr) OVER (PARTITION BY nvp_bid_nr) AS bid_top,
           max(trg_pse_fcr_nr) OVER () AS portfolio_top
    FROM target_prices
)
SELECT nvp_bid_nr, svc_grp_nr, trg_pse_fcr_nr,
       max(cpe_etm_rpp_a) AS cpe_etm_rpp_a, max(svc_grp_trg_pse_a) AS svc_grp_trg_pse_a,
       max(svc_trg_low_rng_a) AS svc_trg_low_rng_a, max(svc_trg_hi_rng_a) AS svc_trg_hi_rng_a,
       trg_pse_fcr_nr = bid_top AS at_bid_top, trg_pse_fcr_nr = portfolio_top AS at_portfolio_top
FROM ranked
WHERE trg_pse_fcr_nr = group_top
GROUP BY ALL
