-- The top five rows of the account list.
-- uses: account_list_revenue
SELECT nvp_bid_nr, shr_ac_nr, list_rev
FROM account_list_revenue
ORDER BY nvp_bid_nr, position
LIMIT 5
