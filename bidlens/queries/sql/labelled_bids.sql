-- The bids with their category named and their valid dates parsed.
WITH dates AS (
    SELECT text, TRY_CAST(text AS TIMESTAMP) AS moment
    FROM (SELECT DISTINCT unnest([bid_sts_eff_dt, nvp_bid_prp_dt, nvp_bid_ini_dt]) AS text FROM bids)
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
      AND moment >= TIMESTAMP '1677-09-22' AND moment < TIMESTAMP '2262-04-12'
)
SELECT bids.*,
       CASE nvp_bid_cgy_typ_cd
           WHEN 1 THEN 'National' WHEN 2 THEN 'Major' WHEN 3 THEN 'Key' WHEN 4 THEN 'Small' ELSE 'Not known'
       END AS category,
       (SELECT moment FROM dates WHERE text = bid_sts_eff_dt) AS status_at,
       (SELECT moment FROM dates WHERE text = nvp_bid_prp_dt) AS proposed_at,
       (SELECT moment FROM dates WHERE text = nvp_bid_ini_dt) AS initiated_at
FROM bids
