-- Each account's revenue and position on each bid.
SELECT nvp_bid_nr, shr_ac_nr, sum(shr_pjt_wvl_qy * shr_pjt_grs_rpp_a) AS list_rev,
       row_number() OVER (PARTITION BY nvp_bid_nr ORDER BY round(list_rev, 4) DESC NULLS LAST, shr_ac_nr)
           AS position
FROM shipper_services
WHERE shr_ac_nr IS NOT NULL
GROUP BY nvp_bid_nr, shr_ac_nr
