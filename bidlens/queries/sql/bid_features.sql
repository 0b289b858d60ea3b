-- All bid-level columns, under their prefix.
-- uses: bid_totals, bid_mode_mix, bid_competitor_profile, prepare_bid_headers
SELECT bidnumber, COLUMNS(* EXCLUDE (bidnumber)) AS "bid_\0"
FROM (
    SELECT *
    FROM bid_totals
    JOIN bid_mode_mix USING (bidnumber)
    JOIN bid_competitor_profile USING (bidnumber)
    LEFT JOIN prepare_bid_headers USING (bidnumber)
)
