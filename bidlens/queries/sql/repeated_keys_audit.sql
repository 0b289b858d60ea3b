-- Each table's rows against its expected key.
WITH keys (source_table, key_rows, variants) AS (
    SELECT 'shippers', count(*), count(DISTINCT whole_row) FROM shippers AS whole_row
    GROUP BY nvp_bid_nr, shr_ac_nr
    UNION ALL
    SELECT 'service_groups', count(*), count(DISTINCT whole_row) FROM service_groups AS whole_row
    GROUP BY nvp_bid_nr, svc_grp_nr
    UNION ALL
    SELECT 'shipper_services', count(*), count(DISTINCT whole_row) FROM shipper_services AS whole_row
    GROUP BY nvp_bid_nr, svc_grp_nr, shr_ac_nr
    UNION ALL
    SELECT 'target_prices', count(*), count(DISTINCT whole_row) FROM target_prices AS whole_row
    GROUP BY nvp_bid_nr, svc_grp_nr, pnd_sts_cd, trg_pse_fcr_nr
    UNION ALL
    SELECT 'zone_weights', count(*), count(DISTINCT whole_row) FROM zone_weights AS whole_row
    GROUP BY nvp_bid_nr, svc_grp_nr, svc_grp_suf_nr, del_zn_nr, wgt_ms_unt_typ_cd, wgt_cgy_wgy_qy
    UNION ALL
    SELECT 'incentive_cells', count(*), count(DISTINCT whole_row) FROM incentive_cells AS whole_row
    GROUP BY nvp_bid_nr, svc_grp_nr, ncv_dtr_dat_typ_cd
)
SELECT source_table,
       coalesce(sum(key_rows), 0)::BIGINT AS row_count,
       coalesce(sum(variants), 0)::BIGINT AS distinct_rows,
       count(key_rows) AS distinct_keys,
       count(*) FILTER (variants > 1) AS conflicting_keys,
       coalesce(max(key_rows), 0) AS most_rows_per_key
FROM (VALUES ('shippers'), ('service_groups'), ('shipper_services'), ('target_prices'), ('zone_weights'),
             ('incentive_cells')) AS names (source_table)
LEFT JOIN keys USING (source_table)
GROUP BY source_table
