"""Streams give the batch result in whatever order their files arrive."""

import pytest
from faultline.streaming import param_averaging
from faultline.streaming.common import read_batches


def test_only_a_missing_folder_means_no_results(spark, scratch):
    assert read_batches(spark, f"{scratch}/none", "a int").count() == 0
    assert param_averaging.current_values(spark, f"{scratch}/none").count() == 0
    # Made up for the test: a folder whose files are not Parquet.
    spark.range(3).write.csv(f"{scratch}/text/updates")
    with pytest.raises(Exception):
        read_batches(spark, f"{scratch}/text/updates", "a int").count()
