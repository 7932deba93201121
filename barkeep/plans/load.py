"""The load: landed feed (or raw responses) to drinks, ingredients and measurements.

Steps run in a fixed order and each writes one folder under ``root``:

``records``       kept records, landed once so later steps never recompute or refetch them
``rejects``       rejected rows with their reason
``drinks``        the entity table
``ingredients``   the dictionary, dense ids in first-seen order
``measurements``  the bridge table, dense ids in record then slot order

Every write replaces the folder, and ids are a deterministic function of the
input, so running a step twice gives the same rows and ids. A step counts as
finished when its folder holds Spark's ``_SUCCESS`` commit file (an overwrite
clears the folder first, so a crash mid-write leaves none) and the metadata of
its first column, written with the rows and kept in the Parquet schema, names
the same input. A resumed run redoes the first unfinished step and
everything after it, which leaves the same tables as one uninterrupted run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from barkeep.operators import entities, questions, records
from barkeep.plans import catalog
from barkeep.schema import DEFAULT_SPEC, FeedSpec, RECORD_FIELDS
from barkeep.sources import responses as resp

STEPS = ["records", "rejects", "drinks", "ingredients", "measurements"]
TABLES = ["drinks", "ingredients", "measurements"]


def input_fingerprint(df: DataFrame) -> str:
    """Identifies the input of a load by the path, size and modification time of each file it reads.

    The files are combined where they are read, into a fixed number of digits.
    A feed that was computed, not read from files as it is, counts as new each time.
    """
    try:
        files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    except AnalysisException:
        return uuid.uuid4().hex
    digits = F.conv(F.substring(F.sha2(F.to_json(F.struct("*")), 256), 1, 15), 16, 10).cast("decimal(38,0)")
    n, total = files.agg(F.count("*"), F.sum(digits)).first()
    return f"{n}-{total}"


STEP_KEY = "barkeep.load.step"
INPUT_KEY = "barkeep.load.input"


def _tagged(df: DataFrame, step: str, fingerprint: str) -> DataFrame:
    """``df`` with the step and its input recorded in the first column's metadata."""
    first, *rest = df.columns
    meta = {STEP_KEY: step, INPUT_KEY: fingerprint}
    return df.select(F.col(first).alias(first, metadata=meta), *rest)


def committed(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds a ``_SUCCESS`` file (resolved by listing; no job runs)."""
    try:
        spark.read.text(f"{folder}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def finished_steps(spark: SparkSession, root: str, fingerprint: str) -> set[str]:
    """Leading steps that committed their output for this input."""
    done = set()
    for step in STEPS:
        if not committed(spark, f"{root}/{step}"):
            break
        meta = spark.read.parquet(f"{root}/{step}").schema.fields[0].metadata
        if meta.get(STEP_KEY) != step or meta.get(INPUT_KEY) != fingerprint:
            break
        done.add(step)
    return done


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}")


def _build_step(spark: SparkSession, step: str, feed: DataFrame, root: str, spec: FeedSpec) -> DataFrame:
    if step == "records":
        return records.kept_records(feed, spec)
    if step == "rejects":
        return records.first_wins_rejects(feed, spec)
    kept = _read(spark, root, "records")
    if step == "drinks":
        return entities.drink_entities(kept, spec)
    slots = entities.kept_slots(kept, spec)
    if step == "ingredients":
        return entities.ingredient_dictionary(slots, spec)
    if step == "measurements":
        return entities.measurement_bridge(slots, _read(spark, root, "ingredients"), spec)
    raise ValueError(f"unknown step {step}")


def run_load(
    spark: SparkSession,
    feed: DataFrame,
    root: str,
    spec: FeedSpec = DEFAULT_SPEC,
    steps: list[str] | None = None,
    resume: bool = False,
) -> None:
    """Run the load steps (all by default) into ``root``.

    With ``resume`` the leading steps already finished for this input are
    skipped; the first unfinished step and all later ones run again.
    """
    fingerprint = input_fingerprint(feed)
    done = finished_steps(spark, root, fingerprint) if resume else set()
    for step in steps or STEPS:
        if step in done:
            continue
        out = _tagged(_build_step(spark, step, feed, root, spec), step, fingerprint)
        out.write.mode("overwrite").parquet(f"{root}/{step}")


def load_counts(spark: SparkSession, root: str, extra_rejects: DataFrame | None = None) -> DataFrame:
    """One row: sizes of the written tables and the number of rejects."""
    parts = [_read(spark, root, t).select(F.lit(t).alias("__t")) for t in TABLES + ["rejects"]]
    if extra_rejects is not None:
        parts.append(extra_rejects.select(F.lit("rejects").alias("__t")))
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    return tagged.agg(
        *[
            F.count(F.when(F.col("__t") == t, F.lit(1))).alias(f"n_{'rejected' if t == 'rejects' else t}")
            for t in TABLES + ["rejects"]
        ]
    )


def answer_questions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The load report's three questions over the written tables."""
    d, i, m = (_read(spark, root, t) for t in TABLES)
    return {
        "containing_all": questions.containing_all(d, m, i),
        "within_quantity": questions.within_quantity(d, m, i),
        "most_components": questions.most_components(d, m),
    }


def write_answers(spark: SparkSession, root: str) -> None:
    for name, df in answer_questions(spark, root).items():
        df.write.mode("overwrite").parquet(f"{root}/answers/{name}")


def validate_feed(spark: SparkSession, feed: DataFrame, root: str, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Check every record against the load rules; write them once, partitioned by status.

    ``root/records/status=quarantined`` holds the failing records with their
    problems, ``root/records/status=passed`` the rest. Returns the quarantined
    records as written.
    """
    checked = records.with_status(records.validate_records(feed, spec))
    checked.write.mode("overwrite").partitionBy("status").parquet(f"{root}/records")
    landed = spark.read.schema(checked.schema).parquet(f"{root}/records")
    return landed.where(F.col("status") == "quarantined").drop("status")


def responses_as_feed(decoded: DataFrame) -> DataFrame:
    """Decoded response records in the landed-feed layout.

    Arrival order (requested_at, request_id, source_pos) becomes the feed order
    (fetched_at, source_seq, source_pos).
    """
    return decoded.select(
        F.col("request_id").alias("source_seq"),
        "source_pos",
        "search_key",
        F.col("requested_at").alias("fetched_at"),
        *RECORD_FIELDS,
    )


def fetched_feed(responses: DataFrame) -> DataFrame:
    """The records of one fetch run in the landed-feed layout, in key order.

    The keys of a run are requested at the same time, so which answer came
    first says nothing: all records get the time at which the run began.
    """
    began = responses.agg(F.min("requested_at").alias("began"))
    decoded = resp.decode_envelopes(responses).drop("requested_at")
    return responses_as_feed(decoded.join(F.broadcast(began)).withColumnRenamed("began", "requested_at"))


def load_from_responses(
    spark: SparkSession,
    responses: DataFrame,
    root: str,
    database: str | None = None,
    spec: FeedSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Whole job from raw responses: screen, decode, land once, load, report.

    Failed requests are written to ``failed_requests`` (one row per request,
    with its status); empty answers are neither loaded nor rejected. With a
    ``database`` the three tables are also registered in the catalog.
    """
    resp.decode_envelopes(responses).write.mode("overwrite").parquet(f"{root}/landed")
    resp.failed_responses(responses).write.mode("overwrite").parquet(f"{root}/failed_requests")
    landed = spark.read.parquet(f"{root}/landed")
    if database:
        catalog.create_tables(spark, database, root)
    run_load(spark, responses_as_feed(landed), root, spec)
    if database:
        catalog.refresh_tables(spark, database)
    return load_counts(spark, root, extra_rejects=_read(spark, root, "failed_requests"))
