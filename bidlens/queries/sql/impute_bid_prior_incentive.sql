-- Each bid's prior incentive, 0 where a conversion bid has none.
-- uses: bid_features
SELECT bidnumber, bid_request_reason_descr, if(was_imputed, 0, recorded) AS bid_prior_incentive, was_imputed
FROM (
    SELECT bidnumber, bid_request_reason_descr, bid_prior_incentive AS recorded,
           bid_prior_incentive IS NULL
               AND (bid_request_reason_descr = 'CONVERSION') IS TRUE
               AND (bid_priorgrossrevenue_wkly = 0 AND bid_priornetrevenue_wkly <> 0) IS NOT TRUE AS was_imputed
    FROM bid_features
)
