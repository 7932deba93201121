"""Ready-to-run jobs: each reads the tables in ``folder`` and answers one question.

Every function takes ``(spark, folder)``, where ``folder`` holds
``recipe_feed``, ``feed_responses``, ``search_replies`` and the ``stored_*`` tables
as Parquet, and returns a DataFrame; ``finish_load`` and ``append_to_store`` also take the
folder they complete or append to, and ``fetch_feed`` takes a URL template
instead of a folder. Jobs that write (loads, exports, streams) put their
output under the session's checkpoint dir and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.functions.text import fold_name
from barkeep.operators import baskets, entities, fetch_reports, history, keys, learn, questions, records, repair, reports, similarity
from barkeep.plans import load, maintenance
from barkeep.plans.stores import LISTS, NamedStore
from barkeep.plans.versions import VersionedStore
from barkeep.schema import FEED_RESPONSES, RECIPE_FEED
from barkeep.session import cut_lineage, new_work_dir
from barkeep.sources import fetch
from barkeep.sources import responses as resp
from barkeep.sources.tables import Store, read_feed, read_responses, read_table
from barkeep.streaming import feed_streams


def _store(spark: SparkSession, folder: str) -> Store:
    return Store.from_folder(spark, folder)


# Feed records and the load rules


def german_text_filter(spark: SparkSession, folder: str) -> DataFrame:
    feed = read_feed(spark, folder)
    return records.german_text_filter(feed).select(
        "source_seq", "source_pos", "idDrink", "strDrink", "strInstructionsDE"
    )


def dedupe_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    return records.distinct_records(read_feed(spark, folder))


def slot_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    feed = read_feed(spark, folder)
    out = records.slot_unpivot(feed, ["source_seq", "source_pos", "idDrink"])
    return out


def slot_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return records.slot_gap_report(read_feed(spark, folder))


def first_wins_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return records.first_wins_rejects(read_feed(spark, folder))


def recipe_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return records.recipe_size_histogram(read_feed(spark, folder))


def drink_entities(spark: SparkSession, folder: str) -> DataFrame:
    return entities.drink_entities(records.kept_records(read_feed(spark, folder)))


def ingredient_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    kept = records.kept_records(read_feed(spark, folder), columns=records.slot_columns())
    return entities.ingredient_dictionary(entities.kept_slots(kept))


def measurement_bridge(spark: SparkSession, folder: str) -> DataFrame:
    kept = cut_lineage(records.kept_records(read_feed(spark, folder), columns=records.slot_columns()))
    slots = entities.kept_slots(kept)
    return entities.measurement_bridge(slots, entities.ingredient_dictionary(slots))


def drink_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.drink_version_history(read_feed(spark, folder))


def measure_to_grams(spark: SparkSession, folder: str) -> DataFrame:
    return reports.measure_to_grams(read_feed(spark, folder))


# Fetching the feed


def fetch_feed(spark: SparkSession, url_template: str, keys: list[str] | None = None, **options) -> DataFrame:
    """Request ``url_template`` (with ``{key}``) for every search key and land the answers.

    Returns the landed responses, the input of :func:`load_from_responses`'s
    operators; see :mod:`barkeep.sources.fetch` for concurrency, timeout and
    retries.
    """
    return fetch.fetch_and_land(spark, url_template, new_work_dir(spark, "fetch"), keys, **options)


def _replayed(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Request every key of ``search_replies`` once, land the answers below ``root``, report the failed keys there."""
    replies = read_table(spark, folder, "search_replies")
    landed = fetch.land(fetch.replay_responses(replies, replies), f"{root}/responses")
    resp.failed_responses(landed).write.parquet(f"{root}/failed_keys")
    return landed


def keyed_fetch_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Run a whole fetch against stored answers: what came back for each key, and whether it can be used."""
    landed = _replayed(spark, folder, new_work_dir(spark, "fetch"))
    return resp.with_envelope(landed).select("search_key", "status", "verdict", "n_records", "body")


def fetch_into_named_store(spark: SparkSession, folder: str, store: NamedStore | None = None) -> DataFrame:
    """Fetch all keys and load the records into a store that holds an earlier load, which they replace.

    ``store`` is a new one by default. The answers and the failed keys stay
    next to its tables, in a folder of this run; rejected records and the
    table sizes in ``rejects`` and ``counts``.
    """
    store = store or _new_store(spark)
    store.load(read_feed(spark, folder))
    run = f"{store.root}/fetches/{new_work_dir(spark, 'run').rsplit('-', 1)[-1]}"
    landed = _replayed(spark, folder, run)
    store.load(load.fetched_feed(landed))
    load.load_counts(spark, store.root, spark.read.parquet(f"{run}/failed_keys")).write.parquet(f"{run}/counts")
    return store.recipes().select("drink_id", "drink_name", "date_modified", *LISTS)


# Raw responses of a fetch run


def screen_responses(spark: SparkSession, folder: str) -> DataFrame:
    return resp.screen_responses(read_responses(spark, folder))


def decode_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return resp.decode_envelopes(read_responses(spark, folder))


def fetch_summary(spark: SparkSession, folder: str) -> DataFrame:
    return fetch_reports.fetch_summary(read_responses(spark, folder))


def keys_to_refetch(spark: SparkSession, folder: str) -> DataFrame:
    return fetch_reports.keys_to_refetch(read_responses(spark, folder))


def unfetched_keys(spark: SparkSession, folder: str) -> DataFrame:
    return fetch_reports.unfetched_keys(read_responses(spark, folder))


def response_latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    return fetch_reports.response_latency_stats(read_responses(spark, folder))


# Questions over the stored tables


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return questions.table_counts(s.drinks, s.ingredients, s.measurements)


def recipe_lines(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return questions.recipe_lines(s.drinks, s.measurements, s.ingredients)


def containing_all(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return questions.containing_all(s.drinks, s.measurements, s.ingredients)


def matching_exactly(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return questions.matching_exactly(s.drinks, s.measurements, s.ingredients)


def within_quantity(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return questions.within_quantity(s.drinks, s.measurements, s.ingredients)


def measure_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return questions.measure_numeric(_store(spark, folder).measurements)


def component_counts(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return questions.component_counts(s.drinks, s.measurements)


def most_components(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return questions.most_components(s.drinks, s.measurements)


def ingredient_pairs(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return questions.ingredient_pairs(s.drinks, s.measurements, s.ingredients)


def drinks_by_name_pattern(spark: SparkSession, folder: str) -> DataFrame:
    return questions.drinks_by_name_pattern(spark, _store(spark, folder).drinks)


def orphan_audit(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return keys.orphan_audit(s.drinks, s.ingredients, s.measurements)


# Reports over the stored tables


def instruction_language_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.instruction_language_coverage(_store(spark, folder).drinks)


def tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tag_counts(_store(spark, folder).drinks)


def modified_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.modified_per_month(_store(spark, folder).drinks)


def latest_modified_drinks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_modified_drinks(_store(spark, folder).drinks)


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_summary(_store(spark, folder).drinks)


def category_glass_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_glass_counts(_store(spark, folder).drinks)


def duplicate_drink_names(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_drink_names(_store(spark, folder).drinks)


def duplicate_instructions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_instructions(_store(spark, folder).drinks)


def ingredient_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ingredient_name_variants(_store(spark, folder).ingredients)


def ingredient_usage(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return reports.ingredient_usage(s.drinks, s.measurements, s.ingredients)


def top_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return reports.top_ingredients(s.drinks, s.measurements, s.ingredients)


def top_ingredients_per_category(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return reports.top_ingredients_per_category(s.drinks, s.measurements, s.ingredients)


def ingredient_alcohol_share(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return reports.ingredient_alcohol_share(s.drinks, s.measurements, s.ingredients)


def category_ingredient_lift(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return reports.category_ingredient_lift(s.drinks, s.measurements, s.ingredients)


def ingredient_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return reports.ingredient_cooccurrence(s.drinks, s.measurements)


def grams_per_ingredient(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return reports.grams_per_ingredient(s.drinks, s.measurements, s.ingredients)


def grams_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return reports.grams_quantiles(s.drinks, s.measurements)


def recipe_total_grams(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return reports.recipe_total_grams(s.drinks, s.measurements)


def unconverted_measures(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unconverted_measures(_store(spark, folder).measurements)


def unit_usage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unit_usage(_store(spark, folder).measurements)


def recipes_excluding(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return reports.recipes_excluding(s.drinks, s.measurements, s.ingredients)


def recipes_from_pantry(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return reports.recipes_from_pantry(s.drinks, s.measurements, s.ingredients)


def pantry_next_purchase(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return reports.pantry_next_purchase(s.drinks, s.measurements, s.ingredients)


def approx_distinct_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return reports.approx_distinct_ingredients(s.drinks, s.measurements, s.ingredients)


# Loads and table maintenance (these write under the session's checkpoint dir)


def load_drink_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed feed into the three tables, write rejects and the report's answers."""
    root = new_work_dir(spark, "load")
    load.run_load(spark, read_feed(spark, folder), root)
    load.write_answers(spark, root)
    return load.load_counts(spark, root)


def load_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Raw responses to the three tables, registered in a catalog database of this run."""
    root = new_work_dir(spark, "responses-load")
    database = "barkeep_" + root.rsplit("-", 1)[-1]
    counts = load.load_from_responses(spark, read_responses(spark, folder), root, database=database)
    load.write_answers(spark, root)
    return counts


def finish_load(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Finish the load of ``folder``'s feed into ``root`` after a stop.

    Steps already committed in ``root`` for the same input are kept; the first
    unfinished step and every later one run again, so the tables equal those
    of one uninterrupted run. Returns the load's counts row.
    """
    load.run_load(spark, read_feed(spark, folder), root, resume=True)
    return load.load_counts(spark, root)


def append_to_store(spark: SparkSession, folder: str, store_root: str, staging: str | None = None) -> DataFrame:
    """Append ``folder``'s landed feed to the store at ``store_root``; report the appended drinks.

    ``store_root`` holds the ``drinks``, ``ingredients`` and ``measurements``
    folders of a load. The new rows are computed against the store, staged
    once (so ids cannot shift between computing and writing), then appended;
    stored rows are not rewritten. Records whose id is already stored are
    written to ``store_root/append_rejects``. Name a new ``staging`` folder to
    be able to complete a stopped append: repeat the call with the same one.
    """
    store = Store(*(spark.read.parquet(f"{store_root}/{t}") for t in ["drinks", "ingredients", "measurements"]))
    appended = maintenance.append_feed(read_feed(spark, folder), store)
    landed = maintenance.stage_appended(appended, staging or new_work_dir(spark, "append-staging"))
    maintenance.write_appended(landed, store_root)
    return maintenance.append_report(landed)


def _new_store(spark: SparkSession) -> NamedStore:
    root = new_work_dir(spark, "store")
    return NamedStore(spark, "barkeep_" + root.rsplit("-", 1)[-1], root)


def _digests(rows: DataFrame) -> DataFrame:
    """One digest of all columns per row, to compare tables by without moving their texts."""
    return rows.select(F.unhex(F.sha2(F.to_json(F.struct("*")), 256)).alias("digest"))


def store_roundtrip(spark: SparkSession, folder: str, store: NamedStore | None = None) -> DataFrame:
    """Load the landed feed into ``store`` (by default a new one) twice and read the recipes back.

    A load replaces what was there, so both readings have to be equal; a
    difference raises an error.
    """
    store = store or _new_store(spark)
    feed = read_feed(spark, folder)
    store.load(feed)
    first = cut_lineage(_digests(store.recipes()))
    store.load(feed)
    second = cut_lineage(store.recipes())
    again = cut_lineage(_digests(second))
    if not (first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()):
        raise RuntimeError(f"loading the same feed again changed the tables of {store.database}")
    return second


def store_reset(spark: SparkSession, folder: str, store: NamedStore | None = None) -> DataFrame:
    """Table sizes of ``store`` after a load, a drop, a recreate and an append of the raw responses' records.

    Shows that dropping clears the tables for good. What ``store`` held before
    is replaced; by default it is a new one.
    """
    store = store or _new_store(spark)
    store.load(read_feed(spark, folder))
    stages = [("loaded", store.sizes())]
    store.drop()
    stages.append(("dropped", store.sizes()))
    store.create()
    stages.append(("recreated", store.sizes()))
    records = cut_lineage(resp.decode_envelopes(read_responses(spark, folder)))
    store.append(load.responses_as_feed(records), new_work_dir(spark, "append-staging"))
    stages.append(("appended", store.sizes()))
    rows = [(stage, *sizes.values()) for stage, sizes in stages]
    return spark.createDataFrame(rows, "stage string, n_drinks long, n_ingredients long, n_measurements long")


def upsert_drinks_by_modified(spark: SparkSession, folder: str, store: VersionedStore | None = None) -> DataFrame:
    """Merge the feed into the stored drinks by modification date; replace the drinks table of ``store``."""
    store = store or VersionedStore(spark, new_work_dir(spark, "upsert"))
    store.commit(drinks=maintenance.upsert_drinks(read_feed(spark, folder), _store(spark, folder).drinks))
    return store.table("drinks")


def merge_feed_into_store(spark: SparkSession, folder: str, store: VersionedStore | None = None) -> DataFrame:
    """Bring drinks, ingredients and lines up to date with the feed, in one commit; every line of the merged drinks."""
    store = store or VersionedStore(spark, new_work_dir(spark, "merge"))
    merged = maintenance.merge_feed(read_feed(spark, folder), _store(spark, folder))
    store.commit(drinks=merged.drinks, ingredients=merged.ingredients, measurements=merged.measurements)
    return reports.numbered_lines(store.tables())


def repair_stored_tables(spark: SparkSession, folder: str, store: VersionedStore | None = None) -> DataFrame:
    """Clean the stored dictionary and lines, in one commit with the quarantined lines; the lines that stay."""
    store = store or VersionedStore(spark, new_work_dir(spark, "repair"))
    repaired = repair.repair_tables(_store(spark, folder))
    store.commit(ingredients=repaired.ingredients, measurements=repaired.measurements, quarantine=repaired.quarantine)
    lines = store.table("measurements").join(store.table("ingredients"), "ingredient_id", "left")
    return lines.select("measurement_id", "drink_id", "ingredient_id", "ingredient_name", "measurement", "original_measurement")


def feed_change_report(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.feed_change_report(read_feed(spark, folder), _store(spark, folder).drinks)


def validate_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine failing feed records with their problems; pass the rest on.

    One write: records land partitioned by status, so ``records/status=quarantined``
    and ``records/status=passed`` are the two tables.
    """
    quarantined = load.validate_feed(spark, read_feed(spark, folder), new_work_dir(spark, "validation"))
    return quarantined.select("source_seq", "source_pos", "idDrink", "problems")


def export_recipe_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write every stored drink as a nested JSON document, partitioned by category."""
    s = _store(spark, folder)
    docs = reports.recipe_documents(s.drinks, s.measurements, s.ingredients)
    reports.write_recipe_documents(docs, new_work_dir(spark, "documents"))
    return docs


# Basket analytics and models over the stored drinks


def _baskets(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return baskets.baskets(s.drinks, s.measurements, s.ingredients)


def ingredient_frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.frequent_itemsets(cut_lineage(_baskets(spark, folder)))


def ingredient_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.association_rules(cut_lineage(_baskets(spark, folder)))


def ingredient_components(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.ingredient_components(cut_lineage(_baskets(spark, folder)))


def ingredient_rank(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.ingredient_rank(cut_lineage(_baskets(spark, folder)))


def similar_recipes_exact(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.similar_exact(cut_lineage(_baskets(spark, folder)))


def similar_recipes_minhash(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.similar_minhash(cut_lineage(_baskets(spark, folder)))


def _new_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Kept feed records whose id is not stored yet."""
    kept = records.kept_records(read_feed(spark, folder))
    return cut_lineage(kept.join(_store(spark, folder).drinks.select("drink_id"), "drink_id", "left_anti"))


def alcoholic_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on labelled stored drinks, save the model, label new feed records."""
    s = _store(spark, folder)
    stored = baskets.baskets(s.drinks, s.measurements, s.ingredients)
    train = cut_lineage(learn.alcohol_training_set(stored, s.drinks))
    model = learn.alcohol_classifier(train, model_path=new_work_dir(spark, "models") + "/alcohol")
    new = _new_feed_records(spark, folder)
    scored = learn.with_empty_items(new.select("drink_id"), learn.feed_baskets(new))
    return model.predict(scored).select("drink_id", "predicted")


def category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train a category model on stored drinks, save it, predict the category of new feed records."""
    s = _store(spark, folder)
    stored = baskets.baskets(s.drinks, s.measurements, s.ingredients)
    drinks = learn.with_empty_items(
        s.drinks.select("drink_id", "category", "glass", "instructions"), stored
    )
    train = cut_lineage(drinks.select(
        fold_name("category").alias("label_text"),
        learn.category_tokens("items", "glass", "instructions").alias("tokens"),
    ).where(F.col("label_text").isNotNull() & (F.col("label_text") != "")))
    model = learn.category_classifier(train, model_path=new_work_dir(spark, "models") + "/category")
    new = _new_feed_records(spark, folder)
    scored = learn.with_empty_items(new.select("drink_id", "strGlass", "strInstructions"), learn.feed_baskets(new))
    scored = scored.withColumn("tokens", learn.category_tokens("items", "strGlass", "strInstructions"))
    return learn.predict_labels(model, scored).select("drink_id", "predicted")


def recipe_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stored drinks by ingredient profile; each drink with its cluster and cluster size."""
    clustered = learn.recipe_clusters(
        cut_lineage(_baskets(spark, folder)), model_path=new_work_dir(spark, "models") + "/clusters"
    )
    sizes = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clustered.join(sizes, "cluster").select("drink_id", "cluster", "cluster_size", "items")


# Streaming jobs: the table's file is streamed from its folder; output lands under the checkpoint dir


def stream_ingredient_counts(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "stream-ingredient-counts")
    feed = feed_streams.read_stream(spark, folder, RECIPE_FEED, "recipe_feed.parquet")
    feed_streams.wait(feed_streams.start_ingredient_counts(feed, root))
    return feed_streams.ingredient_counts(spark, root)


def stream_hourly_fetch_counts(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "stream-hourly-counts")
    feed = feed_streams.read_stream(spark, folder, RECIPE_FEED, "recipe_feed.parquet")
    feed_streams.wait(feed_streams.start_hourly_counts(feed, root))
    return feed_streams.hourly_counts(spark, root)


def stream_measure_conversion(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "stream-measures")
    feed = feed_streams.read_stream(spark, folder, RECIPE_FEED, "recipe_feed.parquet")
    feed_streams.wait(feed_streams.start_measure_conversion(feed, root))
    return spark.read.parquet(f"{root}/rows")


def stream_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "stream-drinks")
    responses = feed_streams.read_stream(spark, folder, FEED_RESPONSES, "feed_responses.parquet")
    for query in feed_streams.start_drinks_load(responses, root):
        feed_streams.wait(query)
    return feed_streams.drinks_table(spark, root)
