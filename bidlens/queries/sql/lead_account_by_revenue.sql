-- Each bid's lead account by revenue and by number.
-- uses: account_list_revenue
SELECT nvp_bid_nr,
       first(shr_ac_nr ORDER BY position) AS lead_by_revenue,
       first(list_rev ORDER BY position) AS lead_list_rev,
       min(shr_ac_nr) AS lead_by_number,
       count(*) AS account_count,
       lead_by_revenue <> lead_by_number AS differs
FROM account_list_revenue
GROUP BY nvp_bid_nr
