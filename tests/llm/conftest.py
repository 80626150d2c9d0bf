import pytest

from tests.support.settings import CLUSTER_SETTINGS, spark_settings


@pytest.fixture
def cluster(spark):
    """Yield the session with multiple shuffle partitions and automatic broadcast joins disabled."""
    with spark_settings(spark, CLUSTER_SETTINGS):
        yield spark
