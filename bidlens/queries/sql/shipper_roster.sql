-- The shippers with their rank on the bid, by account descending.
SELECT nvp_bid_nr, shr_ac_nr, reg_nr, dis_nr,
       rank() OVER (PARTITION BY nvp_bid_nr ORDER BY shr_ac_nr DESC NULLS LAST) AS position
FROM shippers
