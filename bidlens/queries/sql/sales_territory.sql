-- Each bid's most frequent region and district.
WITH counted AS (
    SELECT *,
           count(reg_nr) OVER (PARTITION BY nvp_bid_nr, reg_nr) AS region_rows,
           count(dis_nr) OVER (PARTITION BY nvp_bid_nr, dis_nr) AS district_rows
    FROM shippers
)
SELECT nvp_bid_nr,
       first(reg_nr ORDER BY region_rows DESC, reg_nr) AS region,
       first(dis_nr ORDER BY district_rows DESC, dis_nr) AS district
FROM counted
GROUP BY nvp_bid_nr
