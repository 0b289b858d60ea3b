-- Each district's ten largest live proposals.
-- uses: prepare_bid_headers, classified_groups
SELECT bidnumber, district,
       (row_number() OVER (PARTITION BY district ORDER BY round(list_rev, 4) DESC, bidnumber))::INTEGER
           AS position,
       leadaccount, proposed_lag, list_rev
FROM prepare_bid_headers
JOIN (SELECT nvp_bid_nr AS bidnumber, sum(revenue) AS list_rev FROM classified_groups GROUP BY ALL)
    USING (bidnumber)
WHERE status_updated = 'P' AND list_rev IS NOT NULL
QUALIFY position <= 10
