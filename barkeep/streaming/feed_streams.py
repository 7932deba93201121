"""Structured Streaming jobs over a landing folder of feed or response files.

Every job reads new files as they land (any order, any batching), keeps its
progress and state in a checkpoint folder, and survives a stop and restart:
the sink is either Spark's exactly-once file sink, or a per-batch folder that
a replayed batch overwrites with the same rows.

By default no job uses a watermark: rows count however late they arrive, so
the record dedupe and the hourly counts keep state for every key seen. Give
``lateness`` (for example ``"2 days"``) to bound it: the feed gets a watermark
on ``fetched_at``, copies of a record are dropped only within that lateness
(``dropDuplicatesWithinWatermark``; copies share their fetch time), and hourly
state is evicted once the watermark passes the hour; rows later than that are
ignored. The running ingredient counts and the drinks load keep one state row
per name or drink, as large as their result. For large feeds also use the
RocksDB state store (``spark.sql.streaming.stateStore.providerClass =
org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``),
which keeps state on local disk and in checkpoint files rather than in
executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barkeep.functions.measures import with_conversion
from barkeep.functions.text import has_text, parse_id
from barkeep.operators import entities, records
from barkeep.plans.load import responses_as_feed
from barkeep.schema import DEFAULT_SPEC, DRINKS, FeedSpec, RECORD_FIELDS
from barkeep.sources import responses as resp

BATCH = "batch_id"


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` matching ``file_glob`` with a declared schema.

    A match can be a file or a table's folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A stream's source has to be a folder or a pattern; the brackets make one of a plain name.
    return reader.parquet(f"{folder}/[{file_glob[0]}]{file_glob[1:]}" if file_glob[0] != "*" else f"{folder}/{file_glob}")


def _batch_log(path: str, transform=None):
    """foreachBatch writer: a batch's rows go to ``path/batch_id=N``, replaced on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return write


def wait(query) -> None:
    """Block until an ``availableNow`` query has drained its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_latest(spark: SparkSession, path: str, schema: T.StructType, key: list[str]) -> DataFrame:
    """Current rows of a per-batch update log: per key, the row of the latest batch."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    log = spark.read.schema(full).parquet(path)
    others = [f.name for f in schema.fields if f.name not in key]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*others), F.col(BATCH)).alias("__row"))
    return latest.select(*key, *[F.col(f"__row.{c}").alias(c) for c in others])


def _watermarked(feed_stream: DataFrame, lateness: str) -> DataFrame:
    """Add ``__event``, the fetch time as a zoned timestamp (watermarks need one), with a watermark."""
    events = feed_stream.withColumn("__event", F.col("fetched_at").cast("timestamp"))
    return events.withWatermark("__event", lateness)


def distinct_feed_records(feed_stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Drop landed copies of a record; with ``lateness`` only copies within the watermark."""
    if lateness is None:
        return records.distinct_records(feed_stream)
    deduped = _watermarked(feed_stream, lateness).dropDuplicatesWithinWatermark(records.RECORD_KEY)
    return deduped.drop("__event")


def _start(df: DataFrame, mode: str, sink, checkpoint: str, trigger_once: bool = True):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(sink) if callable(sink) else writer.format("parquet").option("path", sink)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Running ingredient counts

INGREDIENT_COUNTS = T.StructType(
    [
        T.StructField("ingredient_name", T.StringType()),
        T.StructField("n_slots", T.LongType()),
        T.StructField("n_records", T.LongType()),
    ]
)


def ingredient_counts_plan(
    feed_stream: DataFrame, spec: FeedSpec = DEFAULT_SPEC, lateness: str | None = None
) -> DataFrame:
    """Dedupe landed rows, then count slots and records per exact name in one aggregation.

    Within a record the names are counted with array functions, so a name
    repeated in one record adds twice to ``n_slots`` and once to ``n_records``.
    """
    recs = distinct_feed_records(feed_stream, lateness)
    n = records.loaded_slot_count(spec)
    slot_names = F.slice(F.array(*[F.col(c) for c in spec.name_fields()]), 1, n)
    per_name = F.transform(
        F.array_distinct(slot_names),
        lambda x: F.struct(x.alias("ingredient_name"), F.size(F.filter(slot_names, lambda y: y == x)).alias("__n")),
    )
    exploded = recs.select(F.explode(per_name).alias("e")).select("e.*")
    return exploded.groupBy("ingredient_name").agg(
        F.sum("__n").cast("bigint").alias("n_slots"), F.count(F.lit(1)).cast("bigint").alias("n_records")
    )


def start_ingredient_counts(
    feed_stream: DataFrame, root: str, spec: FeedSpec = DEFAULT_SPEC, trigger_once=True, lateness: str | None = None
):
    """Each batch publishes the names whose counts changed to ``root/updates``."""
    plan = ingredient_counts_plan(feed_stream, spec, lateness)
    return _start(plan, "update", _batch_log(f"{root}/updates"), f"{root}/checkpoint", trigger_once)


def ingredient_counts(spark: SparkSession, root: str) -> DataFrame:
    return read_latest(spark, f"{root}/updates", INGREDIENT_COUNTS, ["ingredient_name"])


# Hourly fetch counts

HOURLY_COUNTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("kind", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def hourly_counts_plan(feed_stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Distinct records, requests and keys per fetch hour, as one dedupe and one count.

    Each landed row yields three facts (record, request, key) tagged with its
    hour; deduplicating the facts and counting them per hour gives all three
    distinct counts with a single streaming aggregation, and a late row simply
    updates the hour it falls into. With ``lateness`` the hours are taken on
    the fetch time read in the session time zone, so they match the feed's
    clock hours for zones with a whole-hour offset.
    """
    if lateness is None:
        hour = F.window("fetched_at", "1 hour")
    else:
        feed_stream = _watermarked(feed_stream, lateness)
        hour = F.window("__event", "1 hour")
    facts = F.array(
        F.struct(F.lit("n_records").alias("kind"),
                 F.concat_ws("/", F.col("source_seq").cast("string"), F.col("source_pos").cast("string")).alias("value")),
        F.struct(F.lit("n_requests").alias("kind"), F.col("source_seq").cast("string").alias("value")),
        F.struct(F.lit("n_keys").alias("kind"), F.col("search_key").alias("value")),
    )
    # The window struct, not just its start, is the key: it carries the watermark.
    tagged = feed_stream.select(hour.alias("hour"), F.explode(facts).alias("f")).select("hour", "f.kind", "f.value")
    distinct = tagged.dropDuplicates(["hour", "kind", "value"])
    counts = distinct.groupBy("hour", "kind").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("hour.start").cast("timestamp_ntz").alias("window_start"), "kind", "n")


def start_hourly_counts(feed_stream: DataFrame, root: str, trigger_once=True, lateness: str | None = None):
    plan = hourly_counts_plan(feed_stream, lateness)
    return _start(plan, "update", _batch_log(f"{root}/updates"), f"{root}/checkpoint", trigger_once)


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    latest = read_latest(spark, f"{root}/updates", HOURLY_COUNTS, ["window_start", "kind"])
    wide = latest.groupBy("window_start").pivot("kind", ["n_records", "n_requests", "n_keys"]).agg(F.first("n"))
    return wide.select(
        "window_start", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["n_records", "n_requests", "n_keys"]]
    )


# Continuous measure conversion


def measure_conversion_plan(
    feed_stream: DataFrame, spec: FeedSpec = DEFAULT_SPEC, lateness: str | None = None
) -> DataFrame:
    recs = distinct_feed_records(feed_stream, lateness)
    slots = records.slot_unpivot(recs, [*records.RECORD_KEY, spec.id_field], spec)
    converted = with_conversion(slots, "measure", "measurement")
    return converted.select(
        *records.RECORD_KEY,
        "slot",
        spec.id_field,
        "ingredient_name",
        F.col("measure").alias("original_measurement"),
        "measurement",
    )


def start_measure_conversion(
    feed_stream: DataFrame, root: str, spec: FeedSpec = DEFAULT_SPEC, trigger_once=True, lateness: str | None = None
):
    """Append converted slot rows to the Parquet folder ``root/rows`` (exactly once)."""
    plan = measure_conversion_plan(feed_stream, spec, lateness)
    return _start(plan, "append", f"{root}/rows", f"{root}/checkpoint", trigger_once)


# Continuous load of raw responses into the drinks table


def drinks_plan(response_stream: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Per drink id, the kept record that comes first by arrival order.

    The state holds the current first record per id; a late response that is
    earlier by ``requested_at`` replaces it and the id is emitted again.
    """
    decoded = resp.decode_envelopes(response_stream)
    feed = responses_as_feed(decoded)
    kept = feed.where(has_text(spec.required_field)).withColumn("drink_id", parse_id(spec.id_field))
    kept = kept.where(F.col("drink_id").isNotNull())
    payload = F.struct(*[F.col(c) for c in RECORD_FIELDS])
    order = F.struct(*[F.col(c) for c in spec.order])
    best = kept.groupBy("drink_id").agg(F.min_by(payload, order).alias("__r"))
    return best.select("drink_id", "__r.*")


def start_drinks_load(response_stream: DataFrame, root: str, spec: FeedSpec = DEFAULT_SPEC, trigger_once=True):
    """Two queries on one source: changed drinks rows, and failed responses as rejects."""
    drinks = _start(
        drinks_plan(response_stream, spec),
        "update",
        _batch_log(f"{root}/drinks_updates", lambda b: entities.drink_entities(b, spec)),
        f"{root}/checkpoint_drinks",
        trigger_once,
    )
    rejects = _start(
        resp.failed_responses(response_stream), "append", f"{root}/rejects", f"{root}/checkpoint_rejects", trigger_once
    )
    return drinks, rejects


def drinks_table(spark: SparkSession, root: str) -> DataFrame:
    return read_latest(spark, f"{root}/drinks_updates", DRINKS, ["drink_id"])
