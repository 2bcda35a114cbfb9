import pytest

from spendprint.session import parallel_map, scoped_settings


def test_scoped_settings_restores_config_after_error(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    preset_key = "spark.sql.shuffle.partitions"
    with pytest.raises(InterruptedError), scoped_settings(
        spark, {unset_key: 5, preset_key: 3}
    ):
        assert spark.conf.get(preset_key) == "3"
        raise InterruptedError
    assert (spark.conf.get(unset_key, None), spark.conf.get(preset_key)) == (None, "8")


def test_parallel_map_preserves_order_and_inherits_scheduler_pool(spark):
    sc = spark.sparkContext
    pool_key = "spark.scheduler.pool"
    sc.setLocalProperty(pool_key, "features")
    try:
        results = parallel_map(
            spark, lambda item: (item, sc.getLocalProperty(pool_key)), range(20)
        )
    finally:
        sc.setLocalProperty(pool_key, None)
    assert results == [(item, "features") for item in range(20)]
