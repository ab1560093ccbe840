"""Landing-drop jobs: discovery, validation with quarantine, feed scans,
shape drift, re-delivery audit and de-duplicated conformed prints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.dates import day_of
from offerlake.session import scratch_dir
from offerlake.sources import landing
from offerlake.sources.feeds import read_table
from offerlake.sources.sinks import read_own, write_table

QUARANTINE = "batch_id bigint, source_file string, line_no bigint, reason string, line string"


def read_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "landing_lines")


def landing_discovery(spark: SparkSession, base: str) -> DataFrame:
    """Every file of every drop, routed as json, csv or ignored."""
    return landing.discover(read_lines(spark, base))


def validate_and_quarantine(lines: DataFrame, quarantine: str, passed: str | None = None) -> DataFrame:
    """Write the bad feed lines to ``quarantine`` and return the good ones,
    which are also written to ``passed`` if that is given.

    Good lines are the feed lines (prints, taps, pays files) that are not in
    the quarantine; downstream loaders read only those.
    """
    write_table(landing.validation_failures(lines), quarantine)
    bad = read_own(lines.sparkSession, quarantine, QUARANTINE).select("batch_id", "source_file", "line_no")
    feeds = lines.where(F.col("source_file").isin(*landing.JSON_FEEDS, *landing.CSV_FEEDS))
    good = feeds.join(bad, ["batch_id", "source_file", "line_no"], "left_anti")
    if passed:
        write_table(good, passed)
    return good


def landing_validation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Bad feed lines with their first failing check.

    They are written to ``out/quarantine`` and the good lines to ``out/passed``,
    from where loaders take them.
    """
    out = out or scratch_dir(spark, "landing_validation")
    validate_and_quarantine(read_lines(spark, base), f"{out}/quarantine", f"{out}/passed")
    return read_own(spark, f"{out}/quarantine", QUARANTINE)


def quarantine_repair(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Quarantined lines, mended where their fault is only one of form.

    Repaired lines are written to ``out/repaired`` as typed rows for loading,
    the others stay in ``out/quarantine`` as they came.
    """
    out = out or scratch_dir(spark, "quarantine_repair")
    lines = read_lines(spark, base)
    write_table(landing.validation_failures(lines), f"{out}/failed")
    failed = read_own(spark, f"{out}/failed", QUARANTINE)
    write_table(landing.mended(failed, lines), f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    write_table(checked.where("repaired").drop("repaired", "line"), f"{out}/repaired")
    write_table(checked.where("NOT repaired").select("batch_id", "source_file", "line_no", "reason", "line"), f"{out}/quarantine")
    return checked.drop("line")


def drop_fates(lines: DataFrame, manifests: DataFrame) -> DataFrame:
    """Each drop with why none of its lines may be loaded: ``held`` (fewer lines
    than declared, or none declared), ``collision`` (of stems) or ``repeat`` (of
    an earlier drop that is loaded), else null."""
    states = landing.drops(landing.discover(lines)).join(manifests.select("batch_id", "line_count"), "batch_id", "left")
    complete = F.coalesce(F.col("lines") >= F.col("line_count"), F.lit(False))
    states = states.select("batch_id", F.when(~complete, "held").when(F.col("collision"), "collision").alias("fate"))
    repeats = landing.redelivered(lines.join(states.where("fate IS NULL"), "batch_id", "left_semi")).select("batch_id", F.lit("repeat").alias("again"))
    return states.join(repeats, "batch_id", "left").select("batch_id", F.coalesce("fate", "again").alias("fate"))


def landing_reconciliation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load complete drops once each and account for every landing line.

    Good and repaired lines are written as typed rows to ``out/prints``,
    ``out/taps`` and ``out/pays``, bad ones to ``out/quarantine`` and the lines
    of incomplete drops to ``out/held``.  Returns the number of lines of each
    file by what became of them.
    """
    out = out or scratch_dir(spark, "landing_reconciliation")
    lines = read_lines(spark, base)
    write_table(drop_fates(lines, read_table(spark, base, "landing_manifests")), f"{out}/_drops")
    fates = spark.read.parquet(f"{out}/_drops")
    write_table(lines.join(fates.where("fate = 'held'"), "batch_id", "left_semi"), f"{out}/held")

    key, feed_files = ["batch_id", "source_file", "line_no"], [*landing.JSON_FEEDS, *landing.CSV_FEEDS]
    loadable = lines.where(F.col("source_file").isin(feed_files)).join(fates.where("fate IS NULL"), "batch_id", "left_semi")
    write_table(landing.validation_failures(loadable), f"{out}/_failed")
    write_table(landing.mended(read_own(spark, f"{out}/_failed", QUARANTINE), loadable), f"{out}/_mended")
    mended = spark.read.parquet(f"{out}/_mended")
    write_table(mended.where("NOT repaired").select(*key, "reason", "line"), f"{out}/quarantine")

    values = ["day", "user_id", "value_prop", "position", "total"]
    views = landing.scan_feed_json(loadable).withColumns({"day": day_of("day"), "total": F.lit(None).cast("decimal(18,2)")})
    pays = landing.scan_pays_csv(loadable).withColumns({"source_file": F.lit(landing.CSV_FEEDS[0]), "day": day_of("pay_date"), "position": F.lit(None).cast("long")})
    good = views.unionByName(pays, allowMissingColumns=True).where("NOT corrupt").select(*key, *values, F.lit("loaded").alias("fate"))
    typed = good.unionByName(mended.where("repaired").select(*key, *values, F.lit("repaired").alias("fate")))
    write_table(typed, f"{out}/_typed", partition_by=["source_file"])
    typed = spark.read.schema(typed.schema).parquet(f"{out}/_typed")
    for name, file, own in (("prints", "prints.json", "position"), ("taps", "taps.json", "position"), ("pays", "pays.csv", "total")):
        write_table(typed.where(F.col("source_file") == file).select("batch_id", "line_no", "day", "user_id", "value_prop", own), f"{out}/{name}")

    of_file = ["batch_id", "source_file"]
    settled = typed.select(*of_file, "fate").unionByName(mended.where("NOT repaired").select(*of_file, F.lit("quarantined").alias("fate")))
    settled = settled.groupBy(*of_file, "fate").agg(F.count(F.lit(1)).alias("lines"))
    unread = F.when(F.col("source_file").isin(feed_files), "skipped").otherwise("ignored")
    files = lines.groupBy(*of_file).agg(F.count(F.lit(1)).alias("lines")).join(settled.groupBy(*of_file).agg(F.sum("lines").alias("settled")), of_file, "left")
    rest = files.join(fates, "batch_id").select(*of_file, F.coalesce("fate", unread).alias("fate"), (F.col("lines") - F.coalesce("settled", F.lit(0))).alias("lines"))
    return settled.unionByName(rest.where("lines > 0")).select(*of_file, "fate", "lines")


def feed_jsonl_scan(spark: SparkSession, base: str) -> DataFrame:
    return landing.scan_feed_json(read_lines(spark, base))


def pays_csv_scan(spark: SparkSession, base: str) -> DataFrame:
    return landing.scan_pays_csv(read_lines(spark, base))


def landing_schema_drift(spark: SparkSession, base: str) -> DataFrame:
    return landing.schema_drift(read_lines(spark, base))


def redelivered_batch_audit(spark: SparkSession, base: str) -> DataFrame:
    return landing.redelivered(read_lines(spark, base))


def landing_prints_dedup(spark: SparkSession, base: str) -> DataFrame:
    return landing.conformed_prints(read_lines(spark, base))


# Reference statements (DuckDB) for the tests.
LANDING_DISCOVERY_SQL = """
WITH f AS (
  SELECT batch_id, source_file, max(landed_at) AS landed_at, count(*) AS line_count,
    CASE WHEN suffix(source_file, '.json') THEN 'json' WHEN suffix(source_file, '.csv') THEN 'csv' ELSE 'ignored' END AS kind
  FROM landing_lines GROUP BY batch_id, source_file
), s AS (
  SELECT *, CASE kind WHEN 'json' THEN source_file[:-6] WHEN 'csv' THEN source_file[:-5] END AS stem FROM f
)
SELECT batch_id, source_file, landed_at, kind, stem,
  coalesce(stem IS NOT NULL AND (SELECT count(*) FROM s t WHERE t.batch_id = s.batch_id AND t.stem = s.stem) > 1, false) AS collision,
  line_count
FROM s
"""

LANDING_SCHEMA_DRIFT_SQL = """
WITH sig AS (
  SELECT source_file, line AS signature, batch_id FROM landing_lines WHERE source_file = 'pays.csv' AND line_no = 1
  UNION ALL
  SELECT source_file, array_to_string(list_sort(json_keys(line)), ','), batch_id FROM landing_lines
  WHERE source_file IN ('prints.json', 'taps.json') AND json_valid(line) AND json_type(line) = 'OBJECT'
)
SELECT source_file, signature, count(*) AS occurrences, min(batch_id) AS first_batch_id FROM sig GROUP BY ALL
"""

REDELIVERED_BATCH_AUDIT_SQL = """
WITH d AS (
  SELECT batch_id, max(landed_at) AS landed_at, count(*) AS lines, count(DISTINCT source_file) AS files
  FROM landing_lines GROUP BY batch_id
), same AS (
  SELECT a.batch_id, a.files, a.lines, o.batch_id AS original, o.landed_at AS original_at
  FROM d a JOIN d o ON a.lines = o.lines AND (o.landed_at < a.landed_at OR (o.landed_at = a.landed_at AND o.batch_id < a.batch_id))
  WHERE NOT EXISTS (
    SELECT 1 FROM landing_lines x WHERE x.batch_id = a.batch_id AND NOT EXISTS (
      SELECT 1 FROM landing_lines y WHERE y.batch_id = o.batch_id AND y.source_file = x.source_file
        AND y.line_no = x.line_no AND y.line = x.line))
)
SELECT batch_id, arg_min(original, (original_at, original)) AS original_batch_id, any_value(files) AS files, any_value(lines) AS lines
FROM same GROUP BY batch_id
"""

FEED_JSONL_SCAN_SQL = """
WITH l AS (
  SELECT batch_id, source_file, line_no, line, coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS obj
  FROM landing_lines WHERE source_file IN ('prints.json', 'taps.json') AND trim(line, ' \t\r\n') <> ''
), v AS (
  SELECT batch_id, source_file, line_no, CASE WHEN obj THEN CAST(line AS JSON) END AS j FROM l WHERE obj
), t AS (
  SELECT *, json_type(j, '$.day') AS td, json_extract_string(j, '$.day') AS day_text,
    json_type(j, '$.user_id') AS tu, json_type(j, '$.event_data') AS te FROM v
), checked AS (
  SELECT batch_id, source_file, line_no, j,
    (td IS NOT NULL AND td <> 'NULL' AND NOT (td = 'VARCHAR'
        AND regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
        AND coalesce(CASE WHEN length(day_text) > 10 THEN try_strptime(day_text, '%Y-%m-%d %H:%M:%S')
                          ELSE try_strptime(day_text, '%Y-%m-%d') END IS NOT NULL, false)))
    OR (tu IS NOT NULL AND tu <> 'NULL' AND NOT (tu IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.user_id') AS BIGINT) IS NOT NULL))
    OR (te IS NOT NULL AND te NOT IN ('NULL', 'OBJECT')) AS corrupt
  FROM t
)
SELECT batch_id, source_file, line_no,
  CASE WHEN NOT corrupt THEN json_extract_string(j, '$.day') END AS day,
  CASE WHEN NOT corrupt THEN TRY_CAST(json_extract(j, '$.event_data.position') AS BIGINT) END AS position,
  CASE WHEN NOT corrupt THEN json_extract_string(j, '$.event_data.value_prop') END AS value_prop,
  CASE WHEN NOT corrupt THEN TRY_CAST(json_extract(j, '$.user_id') AS BIGINT) END AS user_id,
  corrupt
FROM checked
UNION ALL
SELECT batch_id, source_file, line_no, NULL, NULL, NULL, NULL, true FROM l WHERE NOT obj
"""
