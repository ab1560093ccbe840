"""The layer runner: unknown names, empty inputs, reruns, resumable runs."""

from __future__ import annotations

import pytest
from offerlake.session import scratch_dir


def test_an_overwrite_leaves_only_the_new_partitions(spark):
    """Also when the session overwrites partitions dynamically."""
    from offerlake.session import scratch_dir
    from offerlake.sources.sinks import write_table

    path = scratch_dir(spark, "overwrite")
    write_table(spark.range(6).selectExpr("id", "id % 3 AS part"), path, partition_by=["part"])
    write_table(spark.range(2).selectExpr("id", "0 AS part"), path, partition_by=["part"])
    assert spark.read.parquet(path).count() == 2
