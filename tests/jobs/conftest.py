from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from tests.jobs.odd_estate import write_dataset
from tierforge.session import MIN_SLICE_ROWS, clone_session

# Results must not depend on partitioning or on DST gaps in the session time zone.
EDGE_CASE_SPARK_CONF = {
    MIN_SLICE_ROWS.key: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


class JobDataset(NamedTuple):
    name: str
    path: str
    spark: SparkSession


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def estate(request, spark, tmp_path_factory) -> JobDataset:
    name = request.param
    if name == "sample":
        return JobDataset(name, request.getfixturevalue("sample_estate"), spark)
    path = write_dataset(tmp_path_factory.mktemp(name), empty=name == "empty")
    return JobDataset(
        name,
        path,
        clone_session(spark, EDGE_CASE_SPARK_CONF) if name == "odd" else spark,
    )
