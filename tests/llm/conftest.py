import pytest

_COALESCE_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs exercise partition boundaries."""
    spark.conf.set(_COALESCE_PARTITIONS_SETTING, False)
    yield
    spark.conf.unset(_COALESCE_PARTITIONS_SETTING)
