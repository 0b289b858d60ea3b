"""Generate synthetic source tables that consist mostly of edge cases.

Every column is sampled from a small set of values that fall on a threshold, tie, cancel out, differ only in
case or padding, or are null. Amounts are exactly representable in binary, so sums that should be 0 are exactly 0.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from bidlens.rules import MODES, UNRELIABLE_PRODUCTS
from bidlens.sources.schemas import BID, SCHEMAS

PRODUCTS = [
    *(product for mode_products in MODES.values() for product in mode_products),
    *UNRELIABLE_PRODUCTS,
    "Drone",
]
SERVICES = [f"S{index}" for index in range(len(PRODUCTS))]

DATES = [
    *[
        "2023-01-01",
        "2023-01-01 02:00:00",
        "2023-04-01",
        "2023-04-02",
        "2023-04-02 01:59:59",
    ]
    * 2,
    *[
        "2024-02-29",
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00",
        "2021-12-31 23:59:59",
    ],
    *[
        "1677-09-21",
        "2262-04-12",
        "9999-12-31",
        "2023-02-30",
        "2023-1-1",
        "2023",
        "2023-01-01T00:00:00",
    ],
    *[
        " 2023-01-01",
        "2023-01-01\n",
        "2023-01-01 24:00:00",
        "2023-01-01 23:59:60",
        "soon",
        "",
        None,
    ],
]
PRICES = [8.0, 8.0, 10.0, 10.0, 12.0, 16.0, 6.0, 0.0, -8.0, None]
VOLUMES = [1.0, 5.0, 5.0, 20.0, 25.0, 250.0, 0.0, None]
INCENTIVES = [0.25, 0.25, 0.25, 0.5, 0.0625, -0.0625, 0.5005, 1.0005, 0.0, None]

VALUES_BY_COLUMN = {
    "nvp_bid_sts_cd": ["A", "C", "O", "R", "R", "P", "P", "P", "D", "p", "A ", None],
    "bid_sts_eff_dt": [*DATES, "2262-04-11 23:59:59"],
    "nvp_bid_prp_dt": [*DATES, "1677-09-22"],
    "nvp_bid_ini_dt": DATES,
    "nvp_bid_cgy_typ_cd": [1, 2, 3, 4, 0, 11, None],
    "requestreason": ["1", "01", "2.0", " 3 ", "3", "3", "2.5", "3d", "", None],
    "bid_note": [None, "", " ", 'say "hi", then\r\nleave\\', "#1\nдва", '\\"', "null"],
    "svc_grp_nr": ["001", "001", "002", "003", "004", "1", "001 ", ""],
    "shr_ac_nr": [
        *(f"A{number}" for number in range(150)),
        *["a1", "A1 ", "", "é", "Ａ", "😀", None] * 3,
    ],
    "reg_nr": [1, 2, 3, None],
    "dis_nr": [11, 12, -1, None],
    "mvm_drc_cd": [*["N"] * 18, "n", None],
    "svc_typ_cd": [*SERVICES, *SERVICES[:3], " s1 ", "ZZ"],
    "svm_typ_cd": ["S1", "S1", None],
    "svc_fea_typ_cd": [*["F"] * 18, "", None],
    "pkg_cha_typ_cd": ["BOX", "BOX", None],
    "asy_svc_typ_cd": ["RES", "GDL", "res", None],
    "pkg_acq_mth_typ_cd": ["VAN", None, None],
    "cpe_crr_nr": [15, 83, 7, None],
    "calc_cube_package_density": [4.0, 9.5, None],
    "bid_own_pjt_wvl_qy": [*VOLUMES, -5.0],
    "bid_cus_prr_wvl_qy": [*VOLUMES, 2.0, 4.0, -1.0],
    "ra_tri_nr": ["01", "02", "1", "", None],
    "shr_pjt_wvl_qy": VOLUMES,
    "shr_prr_grs_rvn_a": [130.0, 65.0, 0.0, 0.0, None],
    "shr_prr_net_rvn_a": [104.0, 0.0, 0.0, None],
    "pnd_sts_cd": ["F", "W", None],
    "trg_pse_fcr_nr": [1, 2, 2, 2, 2, 0, None],
    "svc_grp_suf_nr": ["00", None],
    "del_zn_nr": ["2", "2", "8", "46", "47", "002", "2 ", "ALL", "all", "", None],
    "wgt_ms_unt_typ_cd": ["LB", "OZ", "oz", None],
    "wgt_cgy_wgy_qy": [
        "8",
        "9",
        "0016",
        " 5 ",
        "5.004",
        "5.005",
        "100",
        "101",
        "0",
        "-1",
        "2,5",
        "99999999",
        None,
    ],
    "pkgbol": [1.0, 2.5, 10.0, 0.0, -1.0, None],
    "ncv_dtr_dat_typ_cd": ["P", "P", "P", "C", "p", "P ", None],
    "product_mode": ["GND", "GND", "AIR", "ACY", "ACY", "acy", "", None],
    **dict.fromkeys(
        ["rcm_ncv_qy", "ncv_min_qy", "ncv_max_qy", "incentive_freight"], INCENTIVES
    ),
    **dict.fromkeys(["target_low", "target_high"], [*[0.1255] * 8, 0.5, None]),
}

ROWS_PER_BID = {
    "shippers": 2,
    "service_groups": 5,
    "shipper_services": 5,
    "target_prices": 8,
    "zone_weights": 10,
    "ceiling_services": 2,
    "incentive_cells": 6,
    "accessorials": 2,
    "model_responses": 20,
}


def _build_lookup_tables() -> dict[str, list[dict]]:
    service_products = [
        {
            "product": product,
            "svm_typ_cd": service,
            "mvm_drc_cd": "N",
            "svc_fea_typ_cd": "F",
        }
        for product, service in zip(PRODUCTS, SERVICES, strict=True)
    ]
    # The second and third bands overlap, and there is a gap before the fourth.
    bands = [
        (0.0, 40.0, 0.125),
        (40.0, 300.0, 0.25),
        (200.0, 400.0, 0.375),
        (1000.0, 5000.0, 0.5),
    ]
    incentive_caps = [
        dict(
            zip(
                SCHEMAS["incentive_caps"].names,
                (band_index, product, *band),
                strict=True,
            )
        )
        for product in PRODUCTS[1:]
        for band_index, band in enumerate(bands)
    ]
    return {"service_products": service_products, "incentive_caps": incentive_caps}


def write_edge_case_tables(output_dir: str, seed: int, bid_count: int = 150) -> None:
    """Write all source tables as Parquet. The data meets only the few constraints the source system guarantees."""
    rng = random.Random(seed)
    bid_numbers = [f"Q{index:08d}{rng.choice('111289X')}" for index in range(bid_count)]

    def generate_row(table_name: str, bid: str) -> dict:
        return {
            column: rng.choice(VALUES_BY_COLUMN.get(column, PRICES))
            for column in SCHEMAS[table_name].names
        } | {BID: bid}

    tables = {
        "bids": [generate_row("bids", bid) for bid in bid_numbers[: -bid_count // 10]],
        **_build_lookup_tables(),
    }
    for table_name, rows_per_bid in ROWS_PER_BID.items():
        skewed_bids = rng.choices(
            bid_numbers,
            [bid_count / 10] + [1] * (bid_count - 1),
            k=rows_per_bid * bid_count,
        )
        rows = [generate_row(table_name, bid) for bid in skewed_bids]
        if table_name == "model_responses":
            for index, response in enumerate(rows):
                time_offset = timedelta(
                    minutes=30 * rng.randrange(16), microseconds=rng.choice([0, 0, 1])
                )
                response.update(
                    response_id=index, scored_at=datetime(2024, 3, 9, 22) + time_offset
                )
        tables[table_name] = rows + rng.choices(rows, k=len(rows) // 5)

    for table_name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])),
            f"{output_dir}/{table_name}.parquet",
        )
