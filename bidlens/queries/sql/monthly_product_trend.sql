-- Revenue per product and month, empty months included.
-- uses: classified_groups, labelled_bids
WITH offers AS (
    SELECT product, date_trunc('month', initiated_at)::DATE AS month_start, nvp_bid_nr, nvp_bid_sts_cd, revenue
    FROM classified_groups
    JOIN labelled_bids USING (nvp_bid_nr)
    WHERE product IS NOT NULL AND initiated_at IS NOT NULL
),
calendar AS (
    SELECT product, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM offers
    GROUP BY product
)
SELECT product, month_start, count(DISTINCT nvp_bid_nr) AS bid_count,
       coalesce(sum(revenue), 0) AS list_rev,
       coalesce(sum(revenue) FILTER (nvp_bid_sts_cd IN ('A', 'C', 'O')), 0) AS won_list_rev,
       sum(list_rev) OVER (PARTITION BY product ORDER BY month_start ROWS 11 PRECEDING) AS trailing_list_rev,
       lag(list_rev, 12) OVER (PARTITION BY product ORDER BY month_start) AS year_earlier_list_rev
FROM calendar
LEFT JOIN offers USING (product, month_start)
GROUP BY product, month_start
