-- The five largest accounts of each bid.
-- uses: account_list_revenue
SELECT nvp_bid_nr, position::INTEGER AS position, shr_ac_nr, list_rev,
       list_rev / nullif(sum(list_rev) OVER (PARTITION BY nvp_bid_nr), 0) AS revenue_share
FROM account_list_revenue
QUALIFY position <= 5
