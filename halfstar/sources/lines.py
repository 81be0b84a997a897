"""Parsers for raw ``::``-separated text drops (ratings and catalogue lines).

Each line is parsed by column expressions only (split, regular expressions,
checked casts), so parsing is a narrow map inside whole-stage code generation.
Every input line ends up either as a typed row or in a quarantine with the
reason, never silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.values import is_star, parse_decimal, parse_integer

FIELD_SEPARATOR = "::"


def strip_cr(line) -> F.Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_space(text) -> F.Column:
    """The text without white space at either end."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def tag_rating_lines(lines: DataFrame) -> DataFrame:
    """Every ``userId::movieId::rating::timestamp`` line, typed and tagged with ``status``.

    Valid lines: status 'valid', the typed fields, line and reason null.
    Other lines: status 'quarantine', the line unchanged and the reason. One
    frame for both, so a single pass over the drops writes both tables (as
    the two folders of one table partitioned by status).
    """
    body = strip_cr(F.col("line"))
    parts = F.split(body, FIELD_SEPARATOR, -1)

    def field(i: int):
        return strip_space(F.get(parts, i))

    parsed = lines.select(
        "file",
        "line_no",
        "line",
        F.size(parts).alias("_nf"),
        parse_integer(field(0)).alias("userId"),
        parse_integer(field(1)).alias("movieId"),
        parse_decimal(field(2)).alias("rating"),
        parse_integer(field(3)).alias("timestamp"),
    )
    reason = (
        F.when(F.length(strip_space(body)) == 0, F.lit("empty line"))
        .when(F.col("_nf") != 4, F.lit("not four fields"))
        .when(F.col("userId").isNull(), F.lit("userId is not an integer"))
        .when(F.col("movieId").isNull(), F.lit("movieId is not an integer"))
        .when(F.col("rating").isNull(), F.lit("rating is not a number"))
        .when(~is_star("rating"), F.lit("rating off the half-star scale"))
        .when(F.col("timestamp").isNull(), F.lit("timestamp is not epoch seconds"))
    )
    tagged = parsed.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return tagged.select(
        "file",
        "line_no",
        F.when(~ok, F.col("line")).alias("line"),
        *[F.when(ok, F.col(c)).alias(c) for c in ("userId", "movieId", "rating", "timestamp")],
        "reason",
        F.when(ok, F.lit("valid")).otherwise(F.lit("quarantine")).alias("status"),
    )


def valid_rating_rows(tagged: DataFrame) -> DataFrame:
    """file, line_no, userId, movieId, rating, timestamp of the valid lines of :func:`tag_rating_lines`."""
    return tagged.where(F.col("status") == "valid").select(
        "file", "line_no", "userId", "movieId", "rating", "timestamp"
    )


def quarantined_lines(tagged: DataFrame) -> DataFrame:
    """file, line_no, line, reason of the invalid lines of :func:`tag_rating_lines`."""
    return tagged.where(F.col("status") == "quarantine").select("file", "line_no", "line", "reason")


def parse_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantine) of ``userId::movieId::rating::timestamp`` lines.

    Valid rows: file, line_no, userId, movieId, rating, timestamp (never null).
    Quarantine: file, line_no, line, reason.
    """
    tagged = tag_rating_lines(lines)
    return valid_rating_rows(tagged), quarantined_lines(tagged)


def parse_movie_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) of ``movieId::title::genres`` lines.

    A line splits into at most three fields: everything after the second
    separator stays in the third. Missing fields are ''. Empty lines are
    skipped; lines without an integer id keep a null movieId in the rows and
    are also quarantined.
    """
    body = strip_cr(F.col("line"))
    parts = F.split(body, FIELD_SEPARATOR, 3)
    rows = lines.where(body != "").select(
        "file",
        "line_no",
        "line",
        parse_integer(strip_space(F.get(parts, 0))).alias("movieId"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("genres"),
    )
    bad = rows.where(F.col("movieId").isNull()).select(
        "file", "line_no", "line", F.lit("movieId is not an integer").alias("reason")
    )
    return rows.drop("line"), bad
