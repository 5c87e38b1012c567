"""Use three shuffle partitions: enough to split the small test tables while keeping jobs fast."""

import pytest

from tests.support import settings


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
