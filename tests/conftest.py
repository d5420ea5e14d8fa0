import pytest
from hypothesis import HealthCheck, settings

from emberline.runtime import get_session

# Disable timing checks: property tests compete with the JVM for CPU, so timings are unreliable.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")

# Query planning dominates on tiny tables, so tune the JVM for startup time over throughput.
TEST_SPARK_CONF = {
    "spark.master": "local[4]",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC"
    ),
    "spark.default.parallelism": "2",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
    # Results must not depend on the time zone; this one has had DST transitions at midnight.
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}


@pytest.fixture(scope="session")
def spark():
    session = get_session(TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings and restore them after the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Force large-table code paths: more partitions, shuffle joins, small blocks and batches."""
    configure("spark.emberline.maxSeriesRows", 40)
    configure("spark.sql.shuffle.partitions", 5)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
