-- Revenue counted once per group row, and once per account row.
-- uses: classified_groups, prior_revenue
SELECT product, count(*) AS group_rows, sum(copies)::BIGINT AS line_rows,
       sum(amount) AS list_rev_once, sum(amount * copies) AS list_rev_repeated,
       list_rev_repeated / nullif(list_rev_once, 0) AS overstatement
FROM (
    SELECT product, if(revenue = 0, 0.01, revenue) AS amount, coalesce(account_rows, 1) AS copies
    FROM classified_groups
    LEFT JOIN prior_revenue USING (nvp_bid_nr, svc_grp_nr)
    WHERE is_modelled
)
GROUP BY product
