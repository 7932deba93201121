"""Declared schemas of the feed, the raw responses and the normalised tables.

Feed fields are always read as text: typing happens in the load, where bad
values can be rejected or nulled instead of failing the read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

N_SLOTS = 15

# Scalar record fields of the feed, in record order.
RECORD_SCALARS = [
    "idDrink", "strDrink", "strTags", "strVideo", "strCategory", "strIBA",
    "strAlcoholic", "strGlass", "strInstructions", "strInstructionsDE",
    "strInstructionsES", "strInstructionsIT", "strDrinkThumb", "dateModified",
]
INGREDIENT_FIELDS = [f"strIngredient{i}" for i in range(1, N_SLOTS + 1)]
MEASURE_FIELDS = [f"strMeasure{i}" for i in range(1, N_SLOTS + 1)]
RECORD_FIELDS = RECORD_SCALARS + INGREDIENT_FIELDS + MEASURE_FIELDS

# How feed fields map to the columns of the drinks table (feed name, table name).
DRINK_FIELD_MAP = [
    ("strDrink", "drink_name"),
    ("strTags", "tags"),
    ("strVideo", "video_link"),
    ("strCategory", "category"),
    ("strIBA", "iba_category"),
    ("strAlcoholic", "is_alcoholic"),
    ("strGlass", "glass"),
    ("strInstructions", "instructions"),
    ("strInstructionsDE", "instructions_de"),
    ("strInstructionsES", "instructions_es"),
    ("strInstructionsIT", "instructions_it"),
    ("strDrinkThumb", "thumbnail_link"),
]

# The order of a record within a landed feed: request time, request, position.
FEED_ORDER = ["fetched_at", "source_seq", "source_pos"]

RECORD_STRUCT = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])

RECIPE_FEED = T.StructType(
    [
        T.StructField("source_seq", T.LongType()),
        T.StructField("source_pos", T.LongType()),
        T.StructField("search_key", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
    + list(RECORD_STRUCT.fields)
)

FEED_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("search_key", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("elapsed_ms", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Answers to be expected for each search key, to run a fetch without the service.
SEARCH_REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("search_key", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("delay_ms", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

DRINKS = T.StructType(
    [T.StructField("drink_id", T.LongType())]
    + [T.StructField(dst, T.StringType()) for _, dst in DRINK_FIELD_MAP]
    + [T.StructField("date_modified", T.TimestampNTZType())]
)
DRINK_COLUMNS = [f.name for f in DRINKS.fields]

INGREDIENTS = T.StructType(
    [
        T.StructField("ingredient_id", T.LongType()),
        T.StructField("ingredient_name", T.StringType()),
    ]
)

MEASUREMENTS = T.StructType(
    [
        T.StructField("measurement_id", T.LongType()),
        T.StructField("drink_id", T.LongType()),
        T.StructField("ingredient_id", T.LongType()),
        T.StructField("measurement", T.StringType()),
        T.StructField("original_measurement", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "recipe_feed": RECIPE_FEED,
    "feed_responses": FEED_RESPONSES,
    "search_replies": SEARCH_REPLIES,
    "stored_drinks": DRINKS,
    "stored_ingredients": INGREDIENTS,
    "stored_measurements": MEASUREMENTS,
}

# Search keys a complete fetch run asks for: the letters a to z and the digit 1.
EXPECTED_SEARCH_KEYS = [chr(c) for c in range(ord("a"), ord("z") + 1)] + ["1"]


@dataclass(frozen=True)
class FeedSpec:
    """Names the parts of a wide feed record with numbered slots.

    Any feed whose records repeat ``<name_prefix>N`` / ``<measure_prefix>N``
    columns can be normalised with the same operators by passing its own spec.
    """

    id_field: str = "idDrink"
    required_field: str = "strInstructionsDE"
    date_field: str = "dateModified"
    name_prefix: str = "strIngredient"
    measure_prefix: str = "strMeasure"
    n_slots: int = N_SLOTS
    field_map: tuple = field(default_factory=lambda: tuple(DRINK_FIELD_MAP))
    order: tuple = tuple(FEED_ORDER)

    def name_fields(self) -> list[str]:
        return [f"{self.name_prefix}{i}" for i in range(1, self.n_slots + 1)]

    def measure_fields(self) -> list[str]:
        return [f"{self.measure_prefix}{i}" for i in range(1, self.n_slots + 1)]


DEFAULT_SPEC = FeedSpec()
