"""barkeep: recipe-feed analytics on Spark.

Fetches and reads keyed JSON feeds of drink recipes, normalises the wide
records into drinks, ingredients and measurements tables with stable keys,
converts free-text measures to grams and answers co-occurrence, quantity and
ranking questions. Operators are ``DataFrame -> DataFrame`` functions built
from Spark SQL expressions, so Catalyst plans and distributes the work; the
models use Spark ML and the network fetch runs as Arrow-batched
``mapInPandas`` tasks.
"""

__all__ = ["schema"]
