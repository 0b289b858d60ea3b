-- Outcomes by category, region and district, with subtotals.
-- uses: prepare_bid_headers
SELECT CASE grouping(category, region, district)
           WHEN 0 THEN 'district' WHEN 1 THEN 'region' WHEN 3 THEN 'category' ELSE 'all' END AS level,
       category, region, district,
       count(*) AS bid_count,
       count(*) FILTER (win_flag_updated = '1') AS won,
       count(*) FILTER (win_flag_updated = '0') AS lost,
       count(*) FILTER (status = 'P' AND status_updated = 'R') AS stale,
       won / nullif(won + lost, 0) AS win_rate,
       avg(wks_since_init) FILTER (win_flag_updated IN ('0', '1')) AS mean_weeks
FROM prepare_bid_headers
GROUP BY ROLLUP (category, region, district)
HAVING count(*) > 0
