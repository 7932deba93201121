"""Reports on a fetch run: outcomes, retries, gaps and latency per search key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkeep.schema import EXPECTED_SEARCH_KEYS
from barkeep.sources.responses import with_envelope


def fetch_summary(responses: DataFrame) -> DataFrame:
    screened = with_envelope(responses)

    def is_(verdict):
        return F.count(F.when(F.col("verdict") == verdict, F.lit(1)))

    return screened.groupBy("search_key").agg(
        F.count(F.lit(1)).alias("n_requests"),
        is_("ok").alias("n_ok"),
        is_("empty").alias("n_empty"),
        is_("failed").alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("verdict") == "ok", F.col("n_records"))), F.lit(0)).cast("bigint").alias("n_records"),
        F.max("attempt").alias("max_attempt"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )


def keys_to_refetch(responses: DataFrame) -> DataFrame:
    """Keys whose latest request (by time, then request id) failed."""
    screened = with_envelope(responses)
    per_key = screened.groupBy("search_key").agg(
        F.max_by(F.struct("request_id", "status", "verdict"), F.struct("requested_at", "request_id")).alias("__last"),
        F.count(F.lit(1)).alias("attempts"),
    )
    return per_key.where(F.col("__last.verdict") == "failed").select(
        "search_key",
        F.col("__last.request_id").alias("last_request_id"),
        F.col("__last.status").alias("last_status"),
        "attempts",
    )


def unfetched_keys(responses: DataFrame, expected: list[str] | None = None) -> DataFrame:
    """Expected keys with no 'ok' or 'empty' answer, and how often they were requested."""
    expected = EXPECTED_SEARCH_KEYS if expected is None else expected
    spark = responses.sparkSession
    keys = spark.createDataFrame([(k,) for k in expected], "search_key string")
    per_key = with_envelope(responses).groupBy("search_key").agg(
        F.count(F.lit(1)).alias("__n"),
        F.bool_or(F.col("verdict").isin("ok", "empty")).alias("__answered"),
    )
    joined = keys.join(per_key, "search_key", "left")
    return joined.where(~F.coalesce(F.col("__answered"), F.lit(False))).select(
        "search_key", F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("n_requests")
    )


def response_latency_stats(responses: DataFrame) -> DataFrame:
    """Count, min, max, mean and lower median of response times per key.

    The median is exact without gathering a key's values in one place: values
    are counted per (key, value), a running count per key finds the first
    value that covers half of the key's requests.
    """
    timed = responses.where(F.col("elapsed_ms").isNotNull())
    stats = timed.groupBy("search_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("elapsed_ms").alias("min_ms"),
        F.max("elapsed_ms").alias("max_ms"),
        F.avg("elapsed_ms").alias("mean_ms"),
    )
    hist = timed.groupBy("search_key", "elapsed_ms").agg(F.count(F.lit(1)).alias("__c"))
    running = Window.partitionBy("search_key").orderBy("elapsed_ms").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("__cum", F.sum("__c").over(running)).join(stats.select("search_key", "n"), "search_key")
    median = cum.where(F.col("__cum") * 2 >= F.col("n")).groupBy("search_key").agg(
        F.min("elapsed_ms").alias("median_ms")
    )
    return stats.join(median, "search_key").select("search_key", "n", "min_ms", "max_ms", "mean_ms", "median_ms")
