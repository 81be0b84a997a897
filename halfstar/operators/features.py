"""Enrichment and derived columns of rating rows.

* ``enrich``: left join of rating rows to the movie catalogue. The catalogue is
  broadcast only when its measured size is under the broadcast limit; above it
  the join is a shuffle join that adaptive execution splits when one movie is
  hot.
* ``with_features``: calendar fields of the timestamp (UTC), release year from
  the title and the movie's age at rating time.
* ``genres_long`` / ``genre_indicators``: the multi-valued genres text as one
  row per label, or as one 0/1 column per label.

All expressions are built-in column functions, so each step stays inside
whole-stage code generation. Only distinct genres texts are shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.calendar import add_time_features
from halfstar.functions.values import movie_year
from halfstar.session import broadcast_max_bytes, size_in_bytes, sized

# The separator of labels inside the genres text, as a regular expression.
GENRE_SEPARATOR = r"\|"


def catalogue_for_join(movies: DataFrame, size: int | None = None) -> DataFrame:
    """The catalogue side of a join: broadcast if its bytes, given or measured, allow."""
    if (size_in_bytes(movies) if size is None else size) <= broadcast_max_bytes(movies.sparkSession):
        return F.broadcast(movies)
    return movies


def enrich(ratings: DataFrame, movies: DataFrame, movie_bytes: int | None = None) -> DataFrame:
    """Rating rows left-joined to title and genres; unknown movies get nulls."""
    side = catalogue_for_join(movies.select("movieId", "title", "genres"), movie_bytes)
    return ratings.join(side, "movieId", "left").select(
        *[c for c in ratings.columns], "title", "genres"
    )


def with_title_year(df: DataFrame) -> DataFrame:
    """Add movie_year (from the title) and movie_age (rating_year - movie_year)."""
    if "rating_year" not in df.columns:
        df = add_time_features(df)
    return df.withColumn("movie_year", movie_year("title")).withColumn(
        "movie_age", F.col("rating_year").cast("double") - F.col("movie_year")
    )


def with_features(df: DataFrame) -> DataFrame:
    """All derived columns: rating_year, hour, weekday, movie_year, movie_age."""
    return with_title_year(add_time_features(df))


def split_genres(genres="genres"):
    """The genres text as an array of labels, taken as they are (no trimming)."""
    g = F.col(genres) if isinstance(genres, str) else genres
    return F.split(g, GENRE_SEPARATOR, -1)


def genres_long(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per label of ``genres``; null genres give one row with a null label."""
    keep = keep if keep is not None else [c for c in df.columns if c != "genres"]
    return df.select(*keep, F.explode_outer(split_genres()).alias("genre"))


def label_columns(labels: list[str], taken: list[str]) -> dict[str, str]:
    """A column name for each label; no two names, nor one and a name in ``taken``, differ in case alone.

    A label keeps its own text where that is a plain name and free. Of labels that differ
    in case alone, the first by code point keeps it. Any other is spelled out in lower case.
    """
    used, names = {t.lower() for t in taken}, {}
    for label in sorted(labels):
        if re.fullmatch(r"[A-Za-z][A-Za-z0-9-]*", label) and label.lower() not in used:
            names[label] = label
        else:
            names[label] = "genre_" + "".join(c if re.fullmatch("[a-z0-9]", c) else f"_{ord(c):x}_" for c in label)
        used.add(names[label].lower())
    return names


def distinct_labels(df: DataFrame) -> list[str]:
    """The distinct non-null labels of ``genres``, sorted.

    Only distinct genres texts are split, and only the (small) set of distinct
    labels reaches the driver.
    """
    labels = (
        df.select("genres")
        .distinct()
        .select(F.explode(split_genres()).alias("genre"))
        .where(F.col("genre").isNotNull())
        .distinct()
        .collect()
    )
    return sorted(r["genre"] for r in labels)


def genre_indicators(df: DataFrame, labels: list[str], keep: list[str]) -> DataFrame:
    """One 0/1 int column per label: 1 if the row's genres contain it.

    Each distinct genres text is split and searched once, and rows look up its
    indicators. Null genres give 0 everywhere. No looked-up column can be null,
    which keeps the code generated for a hundred columns small enough for the JIT.
    """
    names = label_columns(labels, keep)
    held = [F.coalesce(F.array_contains(split_genres(), F.lit(lab)), F.lit(False)).cast("int").alias(names[lab]) for lab in labels]
    texts = sized(df.select("genres").distinct().select(F.col("genres").alias("_held"), *held))
    rows = df.select(*keep, F.col("genres").alias("_text"))
    return rows.join(texts.for_join(), F.col("_text").eqNullSafe(F.col("_held"))).select(*keep, *[names[lab] for lab in labels])
