-- One line per service group row, at the group's most frequent tier.
-- uses: lines_without_tier
SELECT l.*, ra_tri_nr AS billing_tier
FROM lines_without_tier AS l
LEFT JOIN (
    SELECT nvp_bid_nr, svc_grp_nr, ra_tri_nr
    FROM shipper_services
    WHERE ra_tri_nr IS NOT NULL
    GROUP BY nvp_bid_nr, svc_grp_nr, ra_tri_nr
    QUALIFY row_number() OVER (PARTITION BY nvp_bid_nr, svc_grp_nr ORDER BY count(*) DESC, ra_tri_nr) = 1
) AS s ON s.nvp_bid_nr = l.bidnumber AND s.svc_grp_nr = l.svc_grp_nr
