-- The distinct answers per day and mode.
SELECT scored_at::DATE AS scored_on, product_mode, count(*) AS answers,
       count(*) FILTER (incentive_freight + target_low + target_high IS NULL) AS incomplete,
       avg(incentive_freight) AS mean_incentive,
       min(incentive_freight) AS min_incentive,
       max(incentive_freight) AS max_incentive
FROM (SELECT DISTINCT * FROM model_responses)
GROUP BY ALL
