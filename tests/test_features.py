"""Calendar fields, title years and genre forms on small hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from halfstar.functions.calendar import add_time_features, epoch_seconds_of_ntz
from halfstar.functions.values import movie_year
from halfstar.operators import features


def test_calendar_fields_are_utc_whatever_the_session_zone(spark):
    rows = [(838985046,), (0,), (-1,), (946684799,), (1199577600,)]
    want = [
        (838985046, 1996, 11, "Friday"),
        (0, 1970, 0, "Thursday"),
        (-1, 1969, 23, "Wednesday"),
        (946684799, 1999, 23, "Friday"),
        (1199577600, 2008, 0, "Sunday"),
    ]
    df = spark.createDataFrame(rows, "timestamp long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = add_time_features(df).select("timestamp", "rating_year", "hour", "weekday").collect()
            assert sorted(tuple(r) for r in got) == sorted(want), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_epoch_seconds_of_wall_clock_timestamps_round_down(spark):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ'2009-01-14 00:45:31.778799' AS t UNION ALL "
        "SELECT TIMESTAMP_NTZ'1969-12-31 23:59:59.5'"
    )
    got = sorted(r[0] for r in df.select(epoch_seconds_of_ntz("t")).collect())
    assert got == [-1, 1231893931]


def test_title_year_takes_characters_five_to_two_from_the_end(spark):
    titles = [
        ("Toy Story (1995)", 1995.0),
        ("Heat (1995) ", None),  # trailing space shifts the window
        ("Span (1990-1992)", 1992.0),
        ("Bracket [1990]", 1990.0),
        ("No year", None),
        ("ab", None),
        ("12345", 1234.0),
        ("", None),
        (None, None),
        ("Amélie (2001)", 2001.0),
    ]
    df = spark.createDataFrame([(t,) for t, _ in titles], "title string")
    got = {r[0]: r[1] for r in df.select("title", movie_year("title")).collect()}
    for title, want in titles:
        assert got[title] == want, title


def test_short_titles_keep_what_exists_of_the_range(spark):
    df = spark.createDataFrame([("ab",), ("a1",)], "title string")
    got = {r[0]: r[1] for r in df.select("title", F.substring("title", -5, 4)).collect()}
    assert got == {"ab": "a", "a1": "a"}


GENRES = [
    (1, "Comedy|Drama"),
    (2, ""),
    (3, None),
    (4, "(no genres listed)"),
    (5, "Drama|Drama"),
    (6, "Drama | comedy"),
]


def test_genres_long_takes_pieces_as_they_are(spark):
    df = spark.createDataFrame(GENRES, "id int, genres string")
    got = sorted(
        (r["id"], r["genre"]) for r in features.genres_long(df, keep=["id"]).collect()
    )
    assert got == [
        (1, "Comedy"), (1, "Drama"), (2, ""), (3, None), (4, "(no genres listed)"),
        (5, "Drama"), (5, "Drama"), (6, " comedy"), (6, "Drama "),
    ]


def test_genre_indicators_have_one_column_per_label(spark):
    df = spark.createDataFrame(GENRES, "id int, genres string")
    labels = features.distinct_labels(df)
    assert labels == sorted(["Comedy", "Drama", "", "(no genres listed)", "Drama ", " comedy"])
    wide = features.genre_indicators(df, labels, ["id"])
    columns = features.label_columns(labels, ["id"])
    names = list(columns.values())
    assert len(set(names)) == len(names)
    assert wide.count() == len(GENRES)
    by_id = {r["id"]: r for r in wide.collect()}
    assert by_id[1]["Comedy"] == 1 and by_id[1]["Drama"] == 1
    assert by_id[5]["Drama"] == 1 and by_id[5]["Comedy"] == 0
    assert all(by_id[3][n] == 0 for n in names)
    assert by_id[2][columns[""]] == 1


def test_genre_indicators_can_be_written_when_labels_differ_in_case_alone(spark, folder):
    rows = [(1, 1, 4.0, 0, "Children"), (1, 2, 4.0, 0, "children|"), (1, 3, 4.0, 0, "genre_"), (1, 4, 4.0, 0, "rating|Timestamp")]
    df = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long, genres string")
    keep = ["userId", "movieId", "rating", "timestamp"]
    labels = features.distinct_labels(df)
    features.genre_indicators(df, labels, keep).write.parquet(f"{folder}/wide")
    wide = {r["movieId"]: r.asDict() for r in spark.read.parquet(f"{folder}/wide").collect()}
    columns = features.label_columns(labels, keep)
    assert columns["Children"] == "Children"
    assert len({c.lower() for c in [*columns.values(), *keep]}) == len(labels) + len(keep)
    held = {m: {label for label, c in columns.items() if row[c]} for m, row in wide.items()}
    assert held == {1: {"Children"}, 2: {"children", ""}, 3: {"genre_"}, 4: {"rating", "Timestamp"}}


def test_genre_indicators_search_each_genres_text_once(spark):
    df = spark.createDataFrame([(i, ["Drama|War", "War", None][i % 3]) for i in range(30)], "id int, genres string")
    wide = features.genre_indicators(df, ["Drama", "War"], ["id"])
    # What is left to do per row is a lookup.
    plan = wide._jdf.queryExecution().optimizedPlan().toString()
    assert "array_contains" not in plan and "split(" not in plan
    assert sorted(map(tuple, wide.collect())) == [(i, int(i % 3 == 0), int(i % 3 < 2)) for i in range(30)]


def test_enrich_keeps_unknown_movies_with_null_text(spark):
    ratings = spark.createDataFrame([(1, 10, 4.0, 0), (1, 99, 3.0, 0)], "userId long, movieId long, rating double, timestamp long")
    movies = spark.createDataFrame([(10, "A (2000)", "Drama")], "movieId long, title string, genres string")
    got = sorted(tuple(r) for r in features.enrich(ratings, movies).collect())
    assert got == [(1, 10, 4.0, 0, "A (2000)", "Drama"), (1, 99, 3.0, 0, None, None)]
