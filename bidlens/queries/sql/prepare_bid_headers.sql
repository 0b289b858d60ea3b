-- The headers with dates parsed, stale proposals expired, and outcomes and reasons labelled.
-- uses: transform_bid_headers, labelled_bids
SELECT bidnumber, status, status_at AS statusdate, proposed_at AS proposeddate, initiated_at AS initiationdate,
       h.category, region, district, h.requestreason, leadaccount,
       floor((epoch(status_at) - epoch(proposed_at)) / 86400)::BIGINT AS proposed_lag,
       if(status = 'P' AND proposed_lag > 90, 'R', status) AS status_updated,
       if(status = 'P', 1, 0) AS proposalbid_flag,
       CASE WHEN status IN ('A', 'C', 'O') THEN '1' WHEN status = 'R' THEN '0' ELSE 'Unclassified' END AS win_flag,
       if(status_updated = 'R', '0', win_flag) AS win_flag_updated,
       CASE TRY_CAST(trim(h.requestreason) AS DOUBLE)
           WHEN 1 THEN 'RETENTION' WHEN 2 THEN 'PENETRATION' WHEN 3 THEN 'CONVERSION' ELSE 'Other'
       END AS request_reason_descr,
       floor((epoch(status_at) - epoch(initiated_at)) / 86400) / 7 AS wks_since_init,
       month(initiated_at)::INTEGER AS month_of_bid
FROM transform_bid_headers AS h
JOIN labelled_bids ON nvp_bid_nr = bidnumber
