-- The rejected guidance, with the first reason that applies.
SELECT *,
       CASE WHEN trg_pse_fcr_nr IS NULL THEN 'missing_factor'
            WHEN svc_trg_low_rng_a + svc_grp_trg_pse_a + svc_trg_hi_rng_a IS NULL THEN 'missing_price'
            WHEN svc_trg_low_rng_a <= 0 OR svc_grp_trg_pse_a <= 0 OR svc_trg_hi_rng_a <= 0 THEN 'not_positive'
            WHEN svc_trg_low_rng_a > svc_trg_hi_rng_a THEN 'inverted_range'
            WHEN svc_grp_trg_pse_a < svc_trg_low_rng_a OR svc_grp_trg_pse_a > svc_trg_hi_rng_a
                THEN 'nominal_outside_range' END AS reason
FROM target_prices
WHERE reason IS NOT NULL
