import pytest

from bidlens.session import build_session, run_concurrently, temporary_settings

TIME_ZONE_KEY = "spark.sql.session.timeZone"
UNSET_CONFIG_KEY = "spark.sql.files.maxRecordsPerFile"


def test_temporary_settings_override_defaults_and_are_reverted_on_error(spark):
    with pytest.raises(KeyError), temporary_settings(
        spark, {TIME_ZONE_KEY: "Asia/Tokyo", UNSET_CONFIG_KEY: "5"}
    ):
        assert build_session().conf.get(TIME_ZONE_KEY) == "Asia/Tokyo"
        raise KeyError
    assert (spark.conf.get(TIME_ZONE_KEY), spark.conf.get(UNSET_CONFIG_KEY, None)) == (
        "UTC",
        None,
    )


def test_concurrent_actions_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "pricing")
    assert run_concurrently(
        spark, [lambda: sc.getLocalProperty("owner"), spark.range(3).count]
    ) == ["pricing", 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
