-- Families of bids, found by passing each bid number on to all greater ones that it reaches.
-- uses: linked_bids
WITH RECURSIVE reached (bid, origin) AS (
    SELECT DISTINCT nvp_bid_nr, nvp_bid_nr FROM shippers
    UNION
    SELECT neighbour, origin FROM reached JOIN linked_bids USING (bid) WHERE neighbour > origin
),
members AS (SELECT bid AS nvp_bid_nr, min(origin) AS family_id FROM reached GROUP BY bid)
SELECT nvp_bid_nr, family_id, family_bids, family_accounts
FROM members
JOIN (
    SELECT family_id, count(DISTINCT nvp_bid_nr) AS family_bids, count(DISTINCT shr_ac_nr) AS family_accounts
    FROM members
    JOIN shippers USING (nvp_bid_nr)
    GROUP BY family_id
) USING (family_id)
