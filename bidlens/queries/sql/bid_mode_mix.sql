-- Each bid's revenue mix, concentration and mode flags.
-- uses: product_mode_shares
SELECT bidnumber,
       sum(if(product_mode = 'GND', pct_product_rev, 0)) AS dom_gnd_pct_rev,
       sum(if(product_mode = 'AIR', pct_product_rev, 0)) AS dom_air_pct_rev,
       sum(if(product IN ('GND_Resi', 'GND_USPS'), pct_product_rev, 0)) AS dom_gnd_resi_usps_pct_rev,
       sum(if(product_mode = 'IE', pct_product_rev, 0)) AS imp_exp_pct_rev,
       sum(if(product = 'Air_CWT', pct_product_rev, 0)) AS air_cwt_pct_rev,
       sum(if(product = 'GND_CWT', pct_product_rev, 0)) AS gnd_cwt_pct_rev,
       sum(pct_product_rev * pct_product_rev) AS product_concentration,
       if(dom_gnd_pct_rev > 0.8 + 1e-9, 1, 0) AS dom_gnd_centric_flag,
       if(dom_air_pct_rev > 0.6 + 1e-9, 1, 0) AS dom_air_centric_flag,
       if(dom_gnd_resi_usps_pct_rev > 0.6 + 1e-9, 1, 0) AS dom_gnd_resi_usps_centric_flag,
       if(imp_exp_pct_rev > 0.4 + 1e-9, 1, 0) AS imp_exp_centric_flag
FROM product_mode_shares
GROUP BY bidnumber
