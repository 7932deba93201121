from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from barkeep.functions.measures import UNIT_GRAMS, gram_text_value, with_conversion

# Published conversions plus edge cases: (input, expected).
GOLDEN = [
    ("2 oz", "56.60 g"),
    ("1 1/2 cl ", "15.00 g"),
    ("3 tblsp", "42.60 g"),
    ("1 tsp ", "5.70 g"),
    ("1 cup", "240.00 g"),
    ("", ""),
    (None, None),
    ("30 ml", "30.00 g"),
    ("2 glasses", "480.00 g"),
    ("1 can", "304.80 g"),
    ("3 drops", "0.15 g"),
    ("1 splash", "5.91 g"),
    ("2 Shots", "88.00 g"),
    ("1/2 oz", "14.15 g"),
    ("1.5 OZ.", "42.45 g"),
    (".5 cl", "5.00 g"),
    ("1e1 ml", "10.00 g"),
    ("2 12 oz", "396.20 g"),
    ("1 -2 oz", "-28.30 g"),
    ("5 cups", "1200.00 g"),
    ("1 1/4 tsp", "7.12 g"),
    ("1/8 ml", "0.12 g"),
    ("2 cloves", "20.00 g"),
    ("1 dozen", "28.30 g"),
    ("2 pecans", "609.60 g"),
    ("1 shotglass", "240.00 g"),
    ("-0 oz", "0.00 g"),
    ("1 oz", "28.30 g"),
    ("  3   oz  ", "84.90 g"),
    # unchanged
    ("1 tbsp", "1 tbsp"),
    ("15 g", "15 g"),
    ("2 dashes", "2 dashes"),
    ("2oz", "2oz"),
    ("splash", "splash"),
    (" ", " "),
    ("1-2 oz", "1-2 oz"),
    ("1 fl oz", "1 fl oz"),
    ("2 oz white", "2 oz white"),
    ("Juice of 1/2", "Juice of 1/2"),
    ("½ oz", "½ oz"),
    ("1,5 cl", "1,5 cl"),
    ("1d oz", "1d oz"),
    ("NaN oz", "NaN oz"),
    ("1/0 oz", "1/0 oz"),
    ("/2 oz", "/2 oz"),
    ("Top up", "Top up"),
]


def python_rule(text):
    """Straightforward per-string statement of the rule, used as the brute-force check."""
    if text is None:
        return None
    parts = text.split()
    if len(parts) < 2:
        return text
    unit = parts[-1].lower()
    total = Fraction(0)
    import re
    for p in parts[:-1]:
        if re.fullmatch(r"[+-]?[0-9]+/[0-9]+", p):
            num, den = p.split("/")
            if int(den) == 0:
                return text
            total += Fraction(int(num), int(den))
        elif re.fullmatch(r"[+-]?(?=[0-9]|\.[0-9])[0-9]*(\.[0-9]*)?([eE][+-]?[0-9]+)?", p):
            total += Fraction(p)
        else:
            return text
    for key, factor in UNIT_GRAMS:
        if key in unit:
            grams = float(total * factor) if isinstance(factor, int) else float(total) * factor
            return f"{grams + 0.0:.2f} g"
    return text


def test_golden_conversions(spark):
    df = spark.createDataFrame([(i, m) for i, (m, _) in enumerate(GOLDEN)], "i int, m string")
    got = {r.i: r.measurement for r in with_conversion(df, "m").collect()}
    for i, (m, want) in enumerate(GOLDEN):
        assert got[i] == want, (m, got[i], want)


def test_matches_brute_force_on_generated_texts(spark):
    qty = ["1", "2", "3/4", "1 1/2", "0.25", ".5", "1e1", "2 12", "7/8", "10", "1/3", "5/6", "-1", "+2"]
    units = ["oz", "cl", "ml", "tblsp", "tsp", "cup", "cups", "glass", "can", "drops", "splash", "shot",
             "OZ", "Tsp ", "g", "dash"]
    texts = [f"{q} {u}" for q in qty for u in units]
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    got = {r.m: r.measurement for r in with_conversion(df, "m").collect()}
    for t in texts:
        assert got[t] == python_rule(t), t


@pytest.mark.parametrize(
    "text, value",
    [("15.00 g", 15.0), ("about 40 g", 0.0), ("1/2 g", 1.0), (" g", 0.0), ("  -2.5e1 g", -25.0),
     ("1e g", 1.0), (".5 G", 0.5), (None, None)],
)
def test_gram_text_value(spark, text, value):
    df = spark.createDataFrame([(text,)], "m string")
    assert df.select(gram_text_value(F.col("m")).alias("v")).first().v == value


def test_conversion_stays_in_the_jvm(spark):
    df = spark.createDataFrame([("1 oz",)], "m string")
    plan = with_conversion(df, "m")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
