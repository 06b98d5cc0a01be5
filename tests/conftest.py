import datetime
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .appName("friendmesh-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="friendmesh-test-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def test_data_dir():
    return os.environ["TEST_DATA_DIR"]


BASE_TS = datetime.datetime(2016, 1, 1)


def line_table(spark, lines, file_name="friends/2016-01-01/part-0.txt", start_id=0, modified=BASE_TS):
    """A friend_lines / profile_lines shaped DataFrame from raw text lines."""
    rows = [(start_id + i, file_name, modified, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, file_modified_at timestamp, line string")


def collect_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}
