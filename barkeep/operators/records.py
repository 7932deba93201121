"""Record-level load rules of the landed feed.

A record is kept when its German instructions are present (null and ``""``
are not; a single space is) and its id parses; per id the first record by
(fetched_at, source_seq, source_pos) wins. Slots are read from 1 upward and
stop at the first empty name, so later names are lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barkeep.functions.text import has_text, is_blank, parse_id, parse_timestamp
from barkeep.operators.keys import first_per_key
from barkeep.schema import DEFAULT_SPEC, FeedSpec

RECORD_KEY = ["source_seq", "source_pos"]


def german_text_filter(feed: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows that carry the required text field; repeated rows stay repeated."""
    return feed.where(has_text(spec.required_field))


def distinct_records(feed: DataFrame) -> DataFrame:
    """Drop rows landed twice. Copies agree in every column, so the record key decides."""
    return feed.dropDuplicates(RECORD_KEY)


def with_drink_id(df: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    return df.withColumn("drink_id", parse_id(spec.id_field))


def kept_records(feed: DataFrame, spec: FeedSpec = DEFAULT_SPEC, columns: list[str] | None = None) -> DataFrame:
    """One record per valid id: the first by feed order among rows with the required text.

    Adds ``drink_id``. Rows without the text are skipped; rows with a bad id or
    a later duplicate id are the rejects of :func:`first_wins_rejects`. With
    ``columns`` only those (plus the order and ``drink_id``) are carried
    through the first-wins shuffle, which keeps long texts out of it when a
    job needs only the slots.
    """
    considered = with_drink_id(german_text_filter(feed, spec), spec).where(F.col("drink_id").isNotNull())
    if columns is not None:
        considered = considered.select(*dict.fromkeys([*spec.order, "drink_id", *columns]))
    return first_per_key(considered, ["drink_id"], list(spec.order))


def slot_columns(spec: FeedSpec = DEFAULT_SPEC) -> list[str]:
    """The numbered ingredient and measure columns, for :func:`kept_records` of slot-only jobs."""
    return [*spec.name_fields(), *spec.measure_fields()]


def first_wins_rejects(feed: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows with the required text that the load rejects, with the reason.

    ``bad_id``: the id does not parse. ``duplicate_id``: an earlier row has the
    same id. Copies of one record are counted once for the first-wins choice and
    then given back their multiplicity, so of two identical first rows exactly
    one is rejected.
    """
    considered = with_drink_id(german_text_filter(feed, spec), spec)
    bad = considered.where(F.col("drink_id").isNull()).select(
        *RECORD_KEY, spec.id_field, F.lit("bad_id").alias("reason")
    )
    valid = considered.where(F.col("drink_id").isNotNull())
    order = list(spec.order)
    recs = valid.groupBy(*RECORD_KEY).agg(
        F.first(spec.id_field).alias(spec.id_field),
        F.first("drink_id").alias("drink_id"),
        *[F.first(c).alias(c) for c in order if c not in RECORD_KEY],
        F.count(F.lit(1)).alias("__copies"),
    )
    winners = first_per_key(recs.select("drink_id", *order), ["drink_id"], order).select(
        "drink_id", F.col("source_seq").alias("__ws"), F.col("source_pos").alias("__wp")
    )
    joined = recs.join(winners, "drink_id")
    is_winner = (F.col("source_seq") == F.col("__ws")) & (F.col("source_pos") == F.col("__wp"))
    n_rejected = F.when(is_winner, F.col("__copies") - 1).otherwise(F.col("__copies"))
    counted = joined.where(n_rejected > 0).select(*RECORD_KEY, spec.id_field, n_rejected.alias("__n"))
    dupes = repeat_rows(counted, "__n").withColumn("reason", F.lit("duplicate_id"))
    return bad.unionByName(dupes)


def repeat_rows(df: DataFrame, n_col: str, chunk: int = 65536) -> DataFrame:
    """Each row of ``df`` repeated ``n_col`` times (the column is dropped).

    Counts are cut into chunks of at most ``chunk`` copies, the chunk rows are
    hash-distributed by (row, chunk) and only then expanded, so no task writes
    more than ``chunk`` copies of one row even when one record was landed very
    many times. The shuffle carries one row per chunk, not per copy.
    """
    n = F.col(n_col)
    cols = [c for c in df.columns if c != n_col]
    pieces = df.where(n > 0).select(
        *cols, n, F.explode(F.sequence(F.lit(0), F.ceil(n / chunk).cast("long") - 1)).alias("__c")
    )
    spread = pieces.repartition(*[F.col(c) for c in cols], F.col("__c"))
    sizes = F.least(F.lit(chunk), n - F.col("__c") * chunk).cast("int")
    return spread.select(*cols, F.explode(F.array_repeat(F.lit(0), sizes)).alias("__x")).drop("__x")


def _gaps(spec: FeedSpec) -> Column:
    return F.array(*[~has_text(c) for c in spec.name_fields()])


def loaded_slot_count(spec: FeedSpec = DEFAULT_SPEC) -> Column:
    """Number of slots the load reads: those before the first empty name."""
    first_gap = F.array_position(_gaps(spec), True)
    return F.when(first_gap == 0, F.lit(spec.n_slots)).otherwise(first_gap - 1).cast("int")


def slot_unpivot(df: DataFrame, keep: list[str], spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per loaded slot: ``keep`` columns plus slot, ingredient_name, measure.

    A narrow transformation (no shuffle): the numbered columns become an array
    of structs, cut at the first empty name and exploded.
    """
    n = loaded_slot_count(spec)
    slots = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("slot"),
                F.col(name).alias("ingredient_name"),
                F.col(measure).alias("measure"),
            )
            for i, (name, measure) in enumerate(zip(spec.name_fields(), spec.measure_fields()), start=1)
        ]
    )
    return df.select(*keep, F.inline(F.filter(slots, lambda s: s["slot"] <= n)))


def slot_gap_report(feed: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Records with filled slots after an empty one, which the load would lose."""
    recs = distinct_records(feed)
    first_gap = F.array_position(_gaps(spec), True).cast("int")
    filled = F.array(*[has_text(c).cast("int") for c in spec.name_fields()])
    lost = F.aggregate(
        F.slice(filled, F.greatest(first_gap + 1, F.lit(1)), spec.n_slots),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    out = recs.select(
        *RECORD_KEY,
        spec.id_field,
        first_gap.alias("first_gap"),
        F.when(first_gap > 0, lost).otherwise(F.lit(0)).cast("int").alias("n_lost"),
    )
    return out.where((F.col("first_gap") > 0) & (F.col("n_lost") > 0))


def recipe_size_histogram(feed: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Kept records by number of loaded slots."""
    kept = kept_records(feed, spec, spec.name_fields())
    return kept.groupBy(loaded_slot_count(spec).alias("n_slots")).agg(F.count(F.lit(1)).alias("n_records"))


PROBLEMS = ["bad_date", "bad_id", "duplicate_id", "missing_german_text", "missing_name", "repeated_row", "slot_gap"]


def validate_records(feed: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Every distinct record with the list of load rules it breaks (sorted; may be empty)."""
    order = list(spec.order)
    recs = feed.groupBy(*RECORD_KEY).agg(
        *[F.first(c).alias(c) for c in feed.columns if c not in RECORD_KEY],
        F.count(F.lit(1)).alias("__copies"),
    )
    recs = with_drink_id(recs, spec)
    winners = first_per_key(
        recs.where(F.col("drink_id").isNotNull()).select("drink_id", *order), ["drink_id"], order
    ).select("drink_id", F.col("source_seq").alias("__ws"), F.col("source_pos").alias("__wp"))
    checked = recs.join(winners, "drink_id", "left")
    first_gap = F.array_position(_gaps(spec), True)
    later_filled = F.exists(
        F.slice(F.array(*[has_text(c) for c in spec.name_fields()]), F.greatest(first_gap + 1, F.lit(1)), spec.n_slots),
        lambda x: x,
    )
    date = F.col(spec.date_field)
    flags = [
        ("bad_date", date.isNotNull() & parse_timestamp(date).isNull()),
        ("bad_id", F.col("drink_id").isNull()),
        (
            "duplicate_id",
            F.col("drink_id").isNotNull()
            & ~((F.col("source_seq") == F.col("__ws")) & (F.col("source_pos") == F.col("__wp"))),
        ),
        ("missing_german_text", ~has_text(spec.required_field)),
        ("missing_name", is_blank("strDrink")),
        ("repeated_row", F.col("__copies") > 1),
        ("slot_gap", (first_gap > 0) & later_filled),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(flags)]), lambda p: p.isNotNull()
    )
    return checked.withColumn("problems", problems).drop("drink_id", "__ws", "__wp", "__copies")


def with_status(validated: DataFrame) -> DataFrame:
    """Add ``status``: 'quarantined' for records with problems, else 'passed'.

    Written with ``partitionBy("status")`` the failing and passing records
    land as two partitions of one table in a single pass over the feed.
    """
    return validated.withColumn(
        "status", F.when(F.size("problems") > 0, F.lit("quarantined")).otherwise(F.lit("passed"))
    )
