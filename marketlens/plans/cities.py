"""One clean name for every spelling of a city."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import city_normal_form
from marketlens.session import checkpointed


def repaired(text: str) -> Column:
    """Text that was read as Latin-1 although it was UTF-8, read again; other text stays."""
    narrow = F.when(F.col(text).rlike(r"^[\x00-\xff]*$"), F.col(text))
    return F.coalesce(F.try_validate_utf8(F.encode(narrow, "ISO-8859-1").cast("string")), text)


def misspellings(names: DataFrame, times: int) -> DataFrame:
    """``state``, ``name`` and ``better``: the most frequent name one letter away with at least ``times`` the rows.

    Two names are at most one letter apart only if they share a form with one
    letter or none left out, so they meet in a join on these forms and no name
    is compared with all others.
    """
    forms = F.explode(F.array_distinct(F.concat(F.array("name"), F.transform(F.sequence(F.lit(1), F.char_length("name")), lambda i: F.concat(
        F.substring("name", 1, i - 1), F.substring("name", i + 1, F.char_length("name")))))))
    short = names.select("state", "name", "rows", forms.alias("form"))
    other = short.select("state", "form", F.col("name").alias("better"), F.col("rows").alias("better_rows"))
    near = short.join(other, ["state", "form"]).where((F.col("better_rows") >= times * F.col("rows")) & (F.levenshtein("name", "better") == 1))
    return near.groupBy("state", "name").agg(F.min_by("better", F.struct(-F.col("better_rows"), F.col("better"))).alias("better"))


def city_names(places: list[DataFrame], times: int = 20) -> DataFrame:
    """The clean name of each raw city text per state, with its rows.

    ``places`` are tables of state and city; all their rows count. Accents,
    case, outer spaces and wrongly decoded letters do not matter. A name that
    is one letter away from another with at least ``times`` its rows is taken
    for a misspelling of it, and if that one is a misspelling too, for one of
    the name behind it.
    """
    rows = reduce(DataFrame.union, [place.toDF("state", "raw_city") for place in places]).where("state IS NOT NULL AND raw_city IS NOT NULL")
    raw = checkpointed(rows.groupBy("state", "raw_city").agg(F.count("*").alias("rows")).withColumn("fixed", repaired("raw_city"))
                       .withColumn("name", city_normal_form("fixed")).drop("fixed").where("name <> ''"))
    better = checkpointed(misspellings(raw.groupBy("state", "name").agg(F.sum("rows").alias("rows")), times))
    # Rows grow at least by ``times`` from name to name. Each pass doubles the steps taken, so four reach 16.
    for _ in range(4):
        onward = better.select("state", F.col("name").alias("better"), F.col("better").alias("best"))
        better = better.join(onward, ["state", "better"], "left").select("state", "name", F.coalesce("best", "better").alias("better"))
    return raw.join(better, ["state", "name"], "left").select("state", "raw_city", "rows", F.coalesce("better", "name").alias("city"))
