"""Tests for the boosting partition count, which matters because each partition emits sums for every open leaf."""

import pytest

from tests.scale.boosted_rows import make_training_set
from tillwise.ml.boosting import BoostingLearner


@pytest.mark.parametrize("size, waves", [(200_000, 1), (60_000_000, 2)])
def test_partition_count_depends_on_cores_and_rows_not_shuffle_partitions(
    spark, size, waves
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 50)
    learner = BoostingLearner(make_training_set(session, size))
    assert (
        learner._rows.rdd.getNumPartitions()
        == waves * spark.sparkContext.defaultParallelism
    )
