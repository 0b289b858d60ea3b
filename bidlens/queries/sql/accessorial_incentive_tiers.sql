-- The highest break that each residential or ground surcharge reaches.
-- uses: bid_mode_mix, product_mode_shares
WITH breaks (kind, tier_break, incentive) AS (
    VALUES ('RES', 0.1, 0), ('RES', 0.15, 0), ('RES', 0.2, 0), ('RES', 0.27, 0.25), ('RES', 0.35, 0.25),
           ('GDL', 2000, 0), ('GDL', 5000, 0), ('GDL', 7000, 0.25), ('GDL', 10000, 0.25)
),
measured AS (
    SELECT DISTINCT nvp_bid_nr, svc_grp_nr, asy_svc_typ_cd,
           if(asy_svc_typ_cd = 'RES', dom_gnd_resi_usps_pct_rev, ground_rev) AS metric
    FROM accessorials
    LEFT JOIN bid_mode_mix ON bidnumber = nvp_bid_nr
    LEFT JOIN (SELECT bidnumber, max(mode_gnd_listrev) AS ground_rev FROM product_mode_shares GROUP BY ALL)
        USING (bidnumber)
    WHERE asy_svc_typ_cd IN ('RES', 'GDL')
)
SELECT measured.*, tier_break::DOUBLE AS tier_break, incentive::DOUBLE AS incentive
FROM measured
LEFT JOIN breaks ON kind = asy_svc_typ_cd AND tier_break <= metric + 1e-9
QUALIFY row_number() OVER (PARTITION BY nvp_bid_nr, svc_grp_nr, asy_svc_typ_cd ORDER BY tier_break DESC) = 1
