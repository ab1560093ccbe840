"""Landing drops: files delivered together, stored one row per line.

``landing_lines`` holds ``batch_id, landed_at, source_file, line_no, line``.
A drop (batch) is routed file by file: a case-sensitive ``.json`` suffix
makes a JSON-lines feed, ``.csv`` a CSV feed with a header, anything else is
ignored.  A drop holding two feed files with the same stem is rejected
whole.  Parsing and checks run per line in the JVM; the only shuffles are
the per-file header lookup and the per-file and per-drop summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.checks import blank, csv_field_count, csv_reason, json_object, json_reason_from_types, json_types
from offerlake.functions.dates import day_of
from offerlake.functions.repairs import mended_amount, mended_day, mended_object

JSON_FEEDS = ("prints.json", "taps.json")
CSV_FEEDS = ("pays.csv",)
PAY_FIELDS = ("pay_date", "total", "user_id", "value_prop")


def file_kind(name: F.Column) -> F.Column:
    return F.when(name.endswith(".json"), F.lit("json")).when(name.endswith(".csv"), F.lit("csv")).otherwise(F.lit("ignored"))


def file_stem(name: F.Column) -> F.Column:
    kind = file_kind(name)
    return F.when(kind == "json", F.expr("substring(source_file, 1, length(source_file) - 5)")).when(
        kind == "csv", F.expr("substring(source_file, 1, length(source_file) - 4)"))


def discover(lines: DataFrame) -> DataFrame:
    """One row per file of every drop: kind, stem, collision, line count."""
    files = lines.groupBy("batch_id", "source_file").agg(F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("line_count"))
    files = files.withColumn("kind", file_kind(F.col("source_file"))).withColumn("stem", file_stem(F.col("source_file")))
    same_stem = Window.partitionBy("batch_id", "stem")
    collision = F.when(F.col("stem").isNotNull(), F.count(F.lit(1)).over(same_stem) > 1).otherwise(F.lit(False))
    return files.withColumn("collision", collision).select("batch_id", "source_file", "landed_at", "kind", "stem", "collision", "line_count")


def drops(discovered: DataFrame) -> DataFrame:
    """One row per drop: arrival time, whether any of its stems collide, number of lines."""
    return discovered.groupBy("batch_id").agg(F.max("landed_at").alias("landed_at"), F.max(F.col("collision").cast("int")).cast("boolean").alias("collision"), F.sum("line_count").alias("lines"))


def json_lines(lines: DataFrame, mend: bool = False) -> DataFrame:
    """Non-blank lines of JSON feed files, parsed, with ``reason`` (NULL when good).

    With ``mend``, faults of form are mended before the checks.
    """
    rows = lines.where(file_kind(F.col("source_file")) == "json").where(~blank(F.col("line")))
    parsed = rows.withColumn("_v", json_object(F.col("line")))
    if mend:
        parsed = parsed.withColumn("_v", mended_object(F.col("_v")))
    typed = parsed.select("*", *json_types(F.col("_v")), F.try_variant_get("_v", "$.day", "string").alias("_day"))
    checked = typed.withColumn("reason", json_reason_from_types(F.col("_day")))
    good = F.col("reason").isNull()
    return _settled(checked, [
        F.col("reason"),
        F.when(good, F.col("_day")).alias("day"),
        F.when(good, F.try_variant_get("_v", "$.event_data.position", "bigint")).alias("position"),
        F.when(good, F.try_variant_get("_v", "$.event_data.value_prop", "string")).alias("value_prop"),
        F.when(good, F.try_variant_get("_v", "$.user_id", "bigint")).alias("user_id"),
        F.when(good, F.col("_t_event").startswith("OBJECT")).alias("_has_event"),
    ])


def _settled(df: DataFrame, results: list[F.Column]) -> DataFrame:
    """Line identity plus check results, emitted through a one-element
    ``inline``.  A later filter on a result (``reason IS NOT NULL``) then
    runs on the computed value: Spark cannot push it below the generator,
    which would otherwise rewrite it into a second copy of the parsing."""
    keep = ["batch_id", "landed_at", "source_file", "line_no", "line"]
    return df.select(*keep, F.inline(F.array(F.struct(*results))))


def csv_lines(lines: DataFrame, mend: bool = False) -> DataFrame:
    """Data lines of CSV feed files with fields bound by the file's header.

    The header is the file's first line; blank lines and later repeats of
    the header are skipped.  Fields are parsed with RFC 4180 quoting and
    bound by name, so files with another column order read the same.  With
    ``mend``, faults of form are mended before the checks.
    """
    rows = lines.where(file_kind(F.col("source_file")) == "csv")
    headers = rows.where(F.col("line_no") == 1).select("batch_id", "source_file", F.col("line").alias("_header"))
    body = rows.where(F.col("line_no") > 1).join(headers, ["batch_id", "source_file"], "left")
    body = body.where(~blank(F.col("line")) & (F.col("line") != F.coalesce(F.col("_header"), F.lit(""))))
    names = F.split(F.col("_header"), ",", -1)
    fields = F.from_csv(F.col("line"), "f1 STRING, f2 STRING, f3 STRING, f4 STRING", {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    body = body.withColumn("_f", fields).withColumn("_n", csv_field_count(F.col("line")))

    def bound(name: str) -> F.Column:
        idx = F.array_position(names, name)
        return F.when(idx == 1, F.col("_f.f1")).when(idx == 2, F.col("_f.f2")).when(idx == 3, F.col("_f.f3")).when(idx == 4, F.col("_f.f4"))

    body = body.select("batch_id", "landed_at", "source_file", "line_no", "line", "_n", *[bound(n).alias(f"_{n}") for n in PAY_FIELDS])
    if mend:
        body = body.withColumns({"_pay_date": mended_day(F.col("_pay_date")), "_total": mended_amount(F.col("_total"))})
    body = body.withColumn("reason", csv_reason(F.col("_n"), F.col("_pay_date"), F.col("_total"), F.col("_user_id")))
    good = F.col("reason").isNull()
    total = F.trim(F.col("_total"))
    return _settled(body, [
        F.col("reason"),
        F.when(good, F.col("_pay_date")).alias("pay_date"),
        F.when(good & ~total.isin("", "NA"), total.try_cast("decimal(18,2)")).alias("total"),
        F.when(good, F.col("_user_id").try_cast("long")).alias("user_id"),
        F.when(good, F.col("_value_prop")).alias("value_prop"),
    ])


def validation_failures(lines: DataFrame) -> DataFrame:
    """Bad lines of the prints, taps and pays files, each with its first failing check."""
    j = json_lines(lines.where(F.col("source_file").isin(*JSON_FEEDS)))
    c = csv_lines(lines.where(F.col("source_file").isin(*CSV_FEEDS)))
    cols = ["batch_id", "source_file", "line_no", "reason", "line"]
    return j.where(F.col("reason").isNotNull()).select(*cols).unionByName(c.where(F.col("reason").isNotNull()).select(*cols))


def mended(failures: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines of ``failures`` after mending their faults of form.

    ``repaired`` tells whether a line now passes all checks; only then does it
    have values.  ``lines`` gives the headers of the CSV files.
    """
    key = ["batch_id", "source_file", "line_no"]
    headers = lines.where(F.col("source_file").isin(*CSV_FEEDS) & (F.col("line_no") == 1)).join(failures.select("batch_id", "source_file"), ["batch_id", "source_file"], "left_semi")
    rows = failures.select(*key, "line").unionByName(headers.select(*key, "line")).withColumn("landed_at", F.lit(None).cast("timestamp"))
    none = F.lit(None)
    views = json_lines(rows, mend=True).select(*key, F.col("reason").alias("fault"), day_of("day").alias("day"), "user_id", "value_prop", "position", none.cast("decimal(18,2)").alias("total"))
    pays = csv_lines(rows, mend=True).select(*key, F.col("reason").alias("fault"), day_of("pay_date").alias("day"), "user_id", "value_prop", none.cast("long").alias("position"), "total")
    return failures.join(views.unionByName(pays), key).select(
        *key, "reason", F.col("fault").isNull().alias("repaired"), "day", "user_id", "value_prop", "position", "total", "line")


def scan_feed_json(lines: DataFrame) -> DataFrame:
    """prints.json and taps.json lines read with the feed schema, bad lines marked."""
    j = json_lines(lines.where(F.col("source_file").isin(*JSON_FEEDS)))
    return j.select("batch_id", "source_file", "line_no", "day", "position", "value_prop", "user_id", F.col("reason").isNotNull().alias("corrupt"))


def scan_pays_csv(lines: DataFrame) -> DataFrame:
    """pays.csv rows bound by header names, bad rows marked."""
    c = csv_lines(lines.where(F.col("source_file").isin(*CSV_FEEDS)))
    return c.select("batch_id", "line_no", "pay_date", "total", "user_id", "value_prop", F.col("reason").isNotNull().alias("corrupt"))


def schema_drift(lines: DataFrame) -> DataFrame:
    """CSV header orders and JSON key sets of the feed files, with counts."""
    csv_sig = lines.where(F.col("source_file").isin(*CSV_FEEDS) & (F.col("line_no") == 1)).select("source_file", F.col("line").alias("signature"), "batch_id")
    keys = F.json_object_keys(F.col("line"))
    json_sig = lines.where(F.col("source_file").isin(*JSON_FEEDS)).select(
        "source_file", F.array_join(F.array_sort(keys), ",").alias("signature"), "batch_id", keys.alias("_k")
    ).where(F.schema_of_variant(json_object(F.col("line"))).startswith("OBJECT")).drop("_k")
    return csv_sig.unionByName(json_sig).groupBy("source_file", "signature").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("batch_id").alias("first_batch_id"))


def redelivered(lines: DataFrame) -> DataFrame:
    """Drops whose whole content repeats an earlier drop's, with that original.

    Each drop gets an order-independent fingerprint (row count plus two sums
    of 64-bit line hashes); drops sharing a fingerprint are candidates, and a
    candidate pair is confirmed by joining their lines, so hash collisions
    cannot produce a false match.
    """
    h1 = F.xxhash64("source_file", "line_no", "line").cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("salt"), "line", "line_no", "source_file").cast("decimal(38,0)")
    per_drop = lines.groupBy("batch_id").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines"),
        F.countDistinct("source_file").alias("files"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2"))
    order = Window.partitionBy("lines", "_h1", "_h2").orderBy("landed_at", "batch_id")
    firsts = per_drop.withColumn("original_batch_id", F.first("batch_id").over(order))
    candidates = firsts.where(F.col("original_batch_id") != F.col("batch_id")).select("batch_id", "original_batch_id", "files", "lines")
    a = lines.select("batch_id", "source_file", "line_no", "line")
    originals = candidates.select(F.col("original_batch_id").alias("batch_id")).distinct()
    b = lines.join(originals, "batch_id", "left_semi").select(F.col("batch_id").alias("original_batch_id"), "source_file", "line_no", "line")
    matched = (
        candidates.select("batch_id", "original_batch_id").join(a, "batch_id")
        .join(b, ["original_batch_id", "source_file", "line_no", "line"])
        .groupBy("batch_id").agg(F.count(F.lit(1)).alias("_matched"))
    )
    return candidates.join(matched, "batch_id").where(F.col("_matched") == F.col("lines")).select("batch_id", "original_batch_id", "files", "lines")


def conformed_prints(lines: DataFrame) -> DataFrame:
    """Good prints.json lines of drops that are neither re-deliveries nor collisions."""
    kept = drops(discover(lines)).where(~F.col("collision")).join(redelivered(lines).select("batch_id"), "batch_id", "left_anti")
    scanned = scan_feed_json(lines.where(F.col("source_file") == "prints.json").join(kept.select("batch_id"), "batch_id", "left_semi"))
    return scanned.where(~F.col("corrupt")).select("batch_id", "line_no", day_of("day").alias("day"), "user_id", "value_prop", "position")
