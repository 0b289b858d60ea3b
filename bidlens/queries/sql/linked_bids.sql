-- Every two different bids that share an account, both ways.
SELECT DISTINCT one.nvp_bid_nr AS bid, other.nvp_bid_nr AS neighbour
FROM shippers AS one
JOIN shippers AS other USING (shr_ac_nr)
WHERE one.nvp_bid_nr <> other.nvp_bid_nr
