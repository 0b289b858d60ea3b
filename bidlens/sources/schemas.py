"""Declared schemas of the source and lookup tables, using the source system's column names."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BID = "nvp_bid_nr"
GROUP = "svc_grp_nr"
ACCOUNT = "shr_ac_nr"
STATUS = "nvp_bid_sts_cd"

# Composite key: a group number is only unique within its bid.
GROUP_KEY = [BID, GROUP]

# Name of the bid number column in the transformed and feature tables.
BID_NUMBER = "bidnumber"
PRODUCT_KEY = [BID_NUMBER, "product"]

_TEXT = StringType()
_INT = IntegerType()
_NUMBER = DoubleType()


class SchemaError(ValueError):
    """Raised when a table is missing required columns."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS = {
    "bids": _build_schema(
        nvp_bid_nr=_TEXT,
        nvp_bid_sts_cd=_TEXT,  # status
        bid_sts_eff_dt=_TEXT,  # status date
        nvp_bid_prp_dt=_TEXT,  # proposal date
        nvp_bid_ini_dt=_TEXT,  # initiation date
        nvp_bid_cgy_typ_cd=_INT,  # customer category
        requestreason=_TEXT,
        bid_note=_TEXT,
    ),
    "shippers": _build_schema(
        nvp_bid_nr=_TEXT,
        shr_ac_nr=_TEXT,
        reg_nr=_INT,  # sales region
        dis_nr=_INT,  # sales district
    ),
    "service_groups": _build_schema(
        nvp_bid_nr=_TEXT,
        svc_grp_nr=_TEXT,
        mvm_drc_cd=_TEXT,  # direction: domestic, export or import
        svc_typ_cd=_TEXT,  # service
        svc_fea_typ_cd=_TEXT,  # service feature
        pkg_cha_typ_cd=_TEXT,  # package type
        cpe_crr_nr=_INT,  # competing carrier
        calc_cube_package_density=_NUMBER,
        bid_own_pjt_wvl_qy=_NUMBER,  # projected pieces per week
        bid_cus_prr_wvl_qy=_NUMBER,  # prior pieces per week
        nvp_bid_frt_grr_a=_NUMBER,  # list price per piece
        own_prj_grs_rpp_a=_NUMBER,  # freight list price per piece
        bid_mrg_cpp_a=_NUMBER,  # marginal cost per piece
        bid_fa_cpp_a=_NUMBER,  # full cost per piece
        cpe_svc_rpp_a=_NUMBER,  # competitor's price as entered by the seller, 0 if not entered
    ),
    "shipper_services": _build_schema(
        nvp_bid_nr=_TEXT,
        svc_grp_nr=_TEXT,
        shr_ac_nr=_TEXT,
        ra_tri_nr=_TEXT,  # billing tier
        shr_pjt_wvl_qy=_NUMBER,  # projected pieces per week
        shr_pjt_grs_rpp_a=_NUMBER,  # list price per piece
        shr_prr_grs_rvn_a=_NUMBER,  # gross revenue of the prior period per weekly piece
        shr_prr_net_rvn_a=_NUMBER,  # net revenue of the prior period per weekly piece
    ),
    "target_prices": _build_schema(
        nvp_bid_nr=_TEXT,
        svc_grp_nr=_TEXT,
        pnd_sts_cd=_TEXT,  # final or pending
        cpe_etm_rpp_a=_NUMBER,  # estimated competitor price per piece
        svc_grp_trg_pse_a=_NUMBER,  # nominal target price
        svc_trg_low_rng_a=_NUMBER,  # low target price
        svc_trg_hi_rng_a=_NUMBER,  # high target price
        trg_pse_fcr_nr=_INT,  # price factor; a higher one supersedes a lower
    ),
    "zone_weights": _build_schema(
        nvp_bid_nr=_TEXT,
        svc_grp_nr=_TEXT,
        svc_grp_suf_nr=_TEXT,
        del_zn_nr=_TEXT,  # delivery zone
        wgt_ms_unt_typ_cd=_TEXT,  # unit of weight
        wgt_cgy_wgy_qy=_TEXT,  # weight in that unit
        pkgbol=_NUMBER,  # pieces per week
    ),
    "ceiling_services": _build_schema(nvp_bid_nr=_TEXT, svc_grp_nr=_TEXT),
    "incentive_cells": _build_schema(
        nvp_bid_nr=_TEXT,
        svc_grp_nr=_TEXT,
        ncv_dtr_dat_typ_cd=_TEXT,  # proposed, current or historic
        rcm_ncv_qy=_NUMBER,  # recommended incentive
        ncv_min_qy=_NUMBER,
        ncv_max_qy=_NUMBER,
    ),
    "accessorials": _build_schema(
        nvp_bid_nr=_TEXT,
        svc_grp_nr=_TEXT,
        mvm_drc_cd=_TEXT,
        svc_fea_typ_cd=_TEXT,
        svm_typ_cd=_TEXT,  # service
        asy_svc_typ_cd=_TEXT,  # surcharge type
        pkg_cha_typ_cd=_TEXT,
        pkg_acq_mth_typ_cd=_TEXT,  # pickup method
    ),
    "model_responses": _build_schema(
        response_id=LongType(),
        nvp_bid_nr=_TEXT,
        svc_grp_nr=_TEXT,
        mvm_drc_cd=_TEXT,
        svc_fea_typ_cd=_TEXT,
        svm_typ_cd=_TEXT,
        asy_svc_typ_cd=_TEXT,
        pkg_cha_typ_cd=_TEXT,
        pkg_acq_mth_typ_cd=_TEXT,
        product_mode=_TEXT,
        incentive_freight=_NUMBER,
        target_low=_NUMBER,
        target_high=_NUMBER,
        scored_at=TimestampNTZType(),
    ),
    "service_products": _build_schema(
        product=_TEXT, svm_typ_cd=_TEXT, mvm_drc_cd=_TEXT, svc_fea_typ_cd=_TEXT
    ),
    "incentive_caps": _build_schema(
        band_nr=_INT,
        product=_TEXT,
        min_list_rev_wkly=_NUMBER,  # inclusive
        max_list_rev_wkly=_NUMBER,  # exclusive
        off_inc_cap=_NUMBER,
    ),
}

# Columns of the bid table that a source may omit entirely.
OPTIONAL_COLUMNS = ("requestreason", "bid_note")

# Small config files that the pricing team maintains as CSV.
ROLLOUT_SCHEMA = _build_schema(digit=_INT, on=BooleanType())
SURCHARGE_BREAKS_SCHEMA = _build_schema(type=_TEXT, breaks=_NUMBER, incentive=_NUMBER)
FEATURE_TYPES_SCHEMA = _build_schema(feature=_TEXT, type=_TEXT)


def require_columns(
    columns: Iterable[str], required: Iterable[str], table: str
) -> None:
    """Raise ``SchemaError`` listing any missing required columns. Matching is case-insensitive."""
    available = {name.lower() for name in columns}
    missing = [name for name in required if name.lower() not in available]
    if missing:
        raise SchemaError(f"{table} lacks the columns {', '.join(missing)}")


def resolve_schema(
    columns: Iterable[str], schema: StructType, table: str
) -> StructType:
    """Return the declared schema minus any missing optional columns. Raise if a required column is missing."""
    available = {name.lower() for name in columns}
    require_columns(
        available,
        [name for name in schema.names if name not in OPTIONAL_COLUMNS],
        table,
    )
    return StructType([field for field in schema if field.name in available])


def conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select exactly the columns returned by ``resolve_schema``, with their declared names and types."""
    schema = resolve_schema(df.columns, schema, table)
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}

    def build_select_expr(name: str, dtype: str) -> str:
        # A redundant cast would prevent predicate pushdown to a database source.
        return (
            f"`{name}` AS `{name}`"
            if source_types[name] == dtype
            else f"CAST(`{name}` AS {dtype}) AS `{name}`"
        )

    return df.selectExpr(
        *[
            build_select_expr(field.name, field.dataType.simpleString())
            for field in schema
        ]
    )
