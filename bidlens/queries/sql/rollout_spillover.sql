-- Each bid's distance from the switched-on bids, by a breadth-first search.
-- uses: linked_bids
WITH RECURSIVE reached (bid, hops, origin) USING KEY (bid) AS (
    SELECT DISTINCT nvp_bid_nr, 0, nvp_bid_nr FROM shippers WHERE nvp_bid_nr LIKE '%1'
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(origin)
    FROM reached
    JOIN linked_bids USING (bid)
    WHERE neighbour NOT IN (SELECT bid FROM recurring.reached)
    GROUP BY neighbour
)
SELECT DISTINCT nvp_bid_nr, hops, origin AS nearest_on_bid
FROM shippers
LEFT JOIN reached ON bid = nvp_bid_nr
