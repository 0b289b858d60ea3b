-- Every proposal aged to the latest status date.
-- uses: labelled_bids
SELECT nvp_bid_nr AS bidnumber, nvp_bid_sts_cd AS status,
       max(status_at) OVER () AS as_of,
       floor((epoch(as_of) - epoch(proposed_at)) / 86400)::BIGINT AS proposed_lag,
       if(status = 'P' AND proposed_lag > 90, 'R', status) AS status_updated,
       CASE WHEN status_updated IN ('A', 'C', 'O') THEN '1'
            WHEN status_updated = 'R' THEN '0'
            ELSE 'Unclassified' END AS win_flag_updated
FROM labelled_bids
