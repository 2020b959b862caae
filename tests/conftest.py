import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

AGENCY = [
    "districts", "property_types", "materials", "criteria", "realtors", "listings",
    "ratings", "deals", "rooms", "badge_events", "deal_changes", "listing_changes",
]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("estate-analytics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ea-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def duck_views(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in AGENCY:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')"
        )
    return con


@pytest.fixture(scope="session")
def duck_sf(data_dir):
    return duck_views(os.path.join(data_dir, "sf0.01"))


@pytest.fixture(scope="session")
def duck_odd(data_dir):
    return duck_views(os.path.join(data_dir, "odd"))
