-- Per product and numeric feature, the Kolmogorov-Smirnov distance between recent and earlier bids.
-- uses: master_table, bid_features, zone_weight_profile
WITH wide AS (
    SELECT * FROM (SELECT COLUMNS(lambda c: c NOT SIMILAR TO 'bid_.*|\d.*') FROM master_table)
    JOIN bid_features USING (bidnumber)
    LEFT JOIN zone_weight_profile USING (bidnumber, product)
    WHERE bid_initiationdate IS NOT NULL
),
typed AS (
    SELECT product AS _product, bid_initiationdate >= TIMESTAMP '2024-07-01' AS _recent,
           struct_pack(kind := typeof(COLUMNS(*)), amount := TRY_CAST(COLUMNS(*)::VARCHAR AS DOUBLE)) AS "\0"
    FROM wide
),
observed AS (
    SELECT _product AS product, _recent AS recent, feature, cell.amount
    FROM typed UNPIVOT (cell FOR feature IN (COLUMNS(* EXCLUDE (_product, _recent))))
    WHERE cell.kind = 'DOUBLE'
),
shares AS (
    SELECT *,
           count(if(recent, amount, NULL)) OVER below / nullif(count(if(recent, amount, NULL)) OVER whole, 0) AS new,
           count(if(recent, NULL, amount)) OVER below / nullif(count(if(recent, NULL, amount)) OVER whole, 0) AS old
    FROM observed
    WINDOW whole AS (PARTITION BY product, feature),
           below AS (PARTITION BY product, feature ORDER BY amount RANGE BETWEEN UNBOUNDED PRECEDING AND 1e-9 FOLLOWING)
)
SELECT product, feature,
       count(amount) FILTER (NOT recent) AS earlier_count, count(amount) FILTER (recent) AS recent_count,
       count(*) FILTER (NOT recent AND amount IS NULL) AS earlier_nulls,
       count(*) FILTER (recent AND amount IS NULL) AS recent_nulls,
       max(abs(new - old)) AS distance
FROM shares
GROUP BY ALL
