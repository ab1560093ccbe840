"""Erasure removes the users' data and nothing else."""

from __future__ import annotations

import re

from offerlake.plans import erasure
from offerlake.session import scratch_dir


def test_only_the_users_data_goes(spark, odd):
    out = scratch_dir(spark, "erased")
    receipt = erasure.user_data_erasure(spark, odd, out).collect()
    assert receipt and erasure.user_data_erasure(spark, out).count() == 0
    for table in erasure.USER_TABLES:
        before, after = spark.read.parquet(f"{odd}/{table}.parquet"), spark.read.parquet(f"{out}/{table}")
        kept = before.where("user_id IS NULL OR NOT (user_id BETWEEN 100000000000 AND 999999999999 AND user_id % 100 = 0)")
        assert after.columns == before.columns and after.exceptAll(kept).count() == kept.exceptAll(after).count() == 0
        assert before.count() - after.count() == sum(r.rows for r in receipt if r.table_name == table)


def test_given_users_vanish_from_raw_lines(spark, sf_small):
    """Lines made up for the test."""
    texts = ['{"user_id":42}', "x42y 420 042", "42 and 42, 7", "", "142", "7"]
    base, out = scratch_dir(spark, "erase-lines"), scratch_dir(spark, "erased-lines")
    lines = spark.createDataFrame([(1, "notes.txt", i, t) for i, t in enumerate(texts)], "batch_id long, source_file string, line_no long, line string")
    lines.write.parquet(f"{base}/landing_lines")
    tables = {t: spark.read.parquet(f"{sf_small}/{t}.parquet") for t in erasure.USER_TABLES}
    users = spark.createDataFrame([(42,), (7,), (42,), (None,)], "user_id long")
    receipt = erasure.erase_users(tables, lines, users, out)
    assert sorted(map(tuple, receipt.collect())) == [(7, "landing_lines", 2), (42, "landing_lines", 3)]
    left = [r.line for r in spark.read.parquet(f"{out}/landing_lines").orderBy("line_no").collect()]
    assert left == ["" if re.search(r"(?<!\d)(42|7)(?!\d)", t) else t for t in texts]
