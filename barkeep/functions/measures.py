"""Free-text measure to gram conversion, as built-in Spark expressions.

Rule: split on white space; at least two tokens are needed. The last token,
lower-cased, is the unit; every other token must be a number in ASCII digits
(``2``, ``-1``, ``1.5``, ``.5``, ``1e1`` or ``a/b`` with ``b`` non-zero) and
the quantity is their exact sum. The first unit key that is a substring of the
unit picks the factor. For whole factors the exact product is rounded to a
double once; for fractional factors the quantity is rounded to a double and
then multiplied. The result prints with two decimals plus `` g``. Anything
that does not fit passes through unchanged, null and ``""`` included.

The quantity is kept as an exact fraction ``(n, d)`` of whole-number doubles,
which is exact while numerators and denominators stay below 2**53.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barkeep.functions.text import WS

# Unit keys in match order and their grams per unit; density is ignored.
UNIT_GRAMS = [
    ("oz", 28.3),
    ("cl", 10),
    ("ml", 1),
    ("tblsp", 14.2),
    ("tsp", 5.7),
    ("cup", 240),
    ("glass", 240),
    ("can", 304.8),
    ("drop", 0.05),
    ("splash", 5.91),
    ("shot", 44),
]

FRACTION_TOKEN = r"^([+-]?[0-9]+)/([0-9]+)$"
DECIMAL_TOKEN = r"^([+-]?)(?=[0-9]|\.[0-9])([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$"
# Longest leading decimal number, as a lenient numeric cast reads it.
LEADING_NUMBER = r"^[ \t\n\f\r\x0b]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quantity(qty_tokens: Column) -> Column:
    """Exact sum of the quantity tokens as ``struct(ok, n, d)``.

    Three passes over the tokens, so each regular expression runs once per
    token: extract the text groups, read them as numbers, then make each token
    an exact fraction ``n/d``. A fraction has a non-empty numerator group when
    it matches; a decimal has a non-empty whole or fractional part.
    """
    groups = F.transform(
        qty_tokens,
        lambda t: F.struct(
            F.regexp_extract(t, FRACTION_TOKEN, 1).alias("fn"),
            F.regexp_extract(t, FRACTION_TOKEN, 2).alias("fd"),
            F.regexp_extract(t, DECIMAL_TOKEN, 1).alias("sign"),
            F.regexp_extract(t, DECIMAL_TOKEN, 2).alias("whole"),
            F.regexp_extract(t, DECIMAL_TOKEN, 3).alias("frac"),
            F.regexp_extract(t, DECIMAL_TOKEN, 4).alias("exp"),
        ),
    )
    numbers = F.transform(
        groups,
        lambda g: F.struct(
            (g["fn"] != "").alias("is_frac"),
            g["fn"].try_cast("double").alias("fn"),
            g["fd"].try_cast("double").alias("fd"),
            ((g["whole"] != "") | (g["frac"] != "")).alias("is_dec"),
            F.concat(g["sign"], g["whole"], g["frac"]).try_cast("double").alias("mantissa"),
            (F.coalesce(F.nullif(g["exp"], F.lit("")).try_cast("double"), F.lit(0.0)) - F.length(g["frac"])).alias(
                "exponent"
            ),
        ),
    )

    def fraction(x: Column) -> Column:
        frac_ok = x["is_frac"] & (x["fd"] != 0)
        dec_ok = ~x["is_frac"] & x["is_dec"]
        scaled = x["exponent"] >= 0
        n = (
            F.when(frac_ok, x["fn"])
            .when(dec_ok & scaled, x["mantissa"] * F.pow(F.lit(10.0), x["exponent"]))
            .when(dec_ok, x["mantissa"])
            .otherwise(F.lit(0.0))
        )
        d = (
            F.when(frac_ok, x["fd"])
            .when(dec_ok & ~scaled, F.pow(F.lit(10.0), -x["exponent"]))
            .otherwise(F.lit(1.0))
        )
        return F.struct((frac_ok | dec_ok).alias("ok"), n.alias("n"), d.alias("d"))

    return F.aggregate(
        F.transform(numbers, fraction),
        F.struct(F.lit(True).alias("ok"), F.lit(0.0).alias("n"), F.lit(1.0).alias("d")),
        lambda acc, t: F.struct(
            (acc["ok"] & t["ok"]).alias("ok"),
            (acc["n"] * t["d"] + t["n"] * acc["d"]).alias("n"),
            (acc["d"] * t["d"]).alias("d"),
        ),
    )


def format_grams(grams) -> Column:
    """Print grams with two decimals (the binary value rounded half to even) plus `` g``."""
    return F.concat(F.call_function("format_number", _col(grams), F.lit("0.00")), F.lit(" g"))


def with_conversion(df, measure: str, out: str = "measurement", unit_out: str | None = None,
                    grams_out: str | None = None):
    """Add the converted text of column ``measure`` as ``out``.

    Optional outputs: the matching unit key and the printed gram value as a
    double. The parse is staged in helper columns (tokens, then unit and
    quantity, then unit key, then grams); each is referenced several times
    later, so the optimizer keeps them as separate projections and every step
    is evaluated once per row.
    """
    tok, unit, qty, key, raw, grams = (f"__{out}_{x}" for x in ("tok", "unit", "qty", "key", "raw", "grams"))
    m = F.col(measure)
    tokens = F.col(tok)
    res = df.withColumn(tok, F.regexp_extract_all(m, F.lit(f"[^{WS}]+"), 0))
    res = res.withColumns(
        {
            unit: F.lower(F.try_element_at(tokens, F.lit(-1))),
            qty: _quantity(F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0)))),
        }
    )
    res = res.withColumn(key, F.coalesce(*[F.when(F.col(unit).contains(k), F.lit(k)) for k, _ in UNIT_GRAMS]))
    factor = F.element_at(F.create_map(*[x for k, f in UNIT_GRAMS for x in (F.lit(k), F.lit(float(f)))]), F.col(key))
    whole_keys = [k for k, f in UNIT_GRAMS if isinstance(f, int)]
    n, d = F.col(f"{qty}.n"), F.col(f"{qty}.d")
    res = res.withColumn(
        raw,
        F.when(F.col(key).isin(whole_keys), F.try_divide(n * factor, d)).otherwise(F.try_divide(n, d) * factor)
        + F.lit(0.0),
    )
    g = F.col(raw)
    finite = ~F.isnan(g) & (F.abs(g) < F.lit(float("inf")))
    converts = m.isNotNull() & (F.size(tokens) >= 2) & F.col(f"{qty}.ok") & F.col(key).isNotNull() & finite
    res = res.withColumn(grams, F.when(converts, g))
    res = res.withColumn(out, F.when(F.col(grams).isNotNull(), format_grams(F.col(grams))).otherwise(m))
    if unit_out:
        res = res.withColumn(unit_out, F.when(F.col(grams).isNotNull(), F.col(key)))
    if grams_out:
        res = res.withColumn(
            grams_out,
            F.when(F.col(grams).isNotNull(), F.call_function("format_number", F.col(grams), F.lit("0.00")).cast("double")),
        )
    return res.drop(tok, unit, qty, key, raw, grams)


def with_conversion_by_text(df, measure: str, out: str = "measurement", unit_out: str | None = None,
                            grams_out: str | None = None):
    """Like :func:`with_conversion`, but each distinct text is converted once.

    Measure texts repeat heavily, so the distinct texts are a small table: it
    is aggregated map-side, converted, and joined back (adaptive execution
    broadcasts it once its size is known). This replaces a per-row parse of
    every slot by one hash lookup per row.
    """
    texts = df.select(F.col(measure).alias("__text")).distinct()
    converted = with_conversion(texts, "__text", out, unit_out=unit_out, grams_out=grams_out)
    joined = df.join(converted, df[measure].eqNullSafe(converted["__text"]), "left")
    return joined.drop("__text")


def gram_text_value(measurement) -> Column:
    """Number of a stored gram text such as ``15.00 g``, read as a lenient cast.

    The last two characters are dropped and the longest leading decimal number
    is read; no leading number gives 0.0 and a null text gives null.
    """
    m = _col(measurement)
    body = m.substr(F.lit(1), F.greatest(F.length(m) - 2, F.lit(0)))
    number = F.regexp_extract(body, LEADING_NUMBER, 1)
    return F.when(m.isNotNull(), F.coalesce(F.nullif(number, F.lit("")).try_cast("double"), F.lit(0.0)))


def is_gram_text(measurement) -> Column:
    """True for texts ending in a space and ``g`` or ``G``, as ``LIKE '% g'`` finds them."""
    return _col(measurement).ilike("% g")
