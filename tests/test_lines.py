"""Parsing of raw rating and catalogue lines; every line is either parsed or quarantined."""

from __future__ import annotations

from halfstar.plans import ingest
from halfstar.sources import lines

# Made-up drop lines for the test, covering the dirty forms the parser must reject.
RATING_LINES = [
    "userId::movieId::rating::timestamp",
    "1::10::4::1230768000",
    "2::20::3.5::1230768001\r",
    " 3 :: 30 :: 4.50 :: 1230768002 ",
    "4::40::4.0::1230768003",
    "",
    "5::50::4",
    "6::60::4::1230768004::x",
    "7:70:4:1230768005",
    "8::80::NA::1230768006",
    "9::90::4,5::1230768007",
    "10::abc::4::1230768008",
    "11::110::4::2009-01-01",
    "12::120::5.5::1230768009",
    "13::130::0::1230768010",
    "x" * 600,
    "14::140::.5::1230768011",
]


def test_rating_lines_split_into_rows_and_quarantine(spark):
    df = spark.createDataFrame(
        [("day1.dat", i + 1, line) for i, line in enumerate(RATING_LINES)],
        "file string, line_no long, line string",
    )
    valid, bad = lines.parse_rating_lines(df)
    got = sorted((r["userId"], r["movieId"], r["rating"], r["timestamp"]) for r in valid.collect())
    assert got == [
        (1, 10, 4.0, 1230768000),
        (2, 20, 3.5, 1230768001),
        (3, 30, 4.5, 1230768002),
        (4, 40, 4.0, 1230768003),
        (14, 140, 0.5, 1230768011),
    ]
    quarantined = bad.collect()
    assert len(quarantined) + len(got) == len(RATING_LINES)
    assert all(r["reason"] for r in quarantined)
    kept_lines = {r["line"] for r in quarantined}
    assert "7:70:4:1230768005" in kept_lines and "" in kept_lines


def test_movie_lines_keep_extra_separators_in_the_third_field(spark):
    raw = [
        "1::Title::Drama",
        "2::A::B::C",
        "3::Only title",
        "4",
        "x::Bad id::Drama",
        "",
        "5::Trailing::Comedy\r",
    ]
    df = spark.createDataFrame(
        [("m1.dat", i + 1, line) for i, line in enumerate(raw)], "file string, line_no long, line string"
    )
    rows, bad = lines.parse_movie_lines(df)
    got = sorted(
        ((r["movieId"] if r["movieId"] is not None else -1), r["title"], r["genres"]) for r in rows.collect()
    )
    assert got == [
        (-1, "Bad id", "Drama"),
        (1, "Title", "Drama"),
        (2, "A", "B::C"),
        (3, "Only title", ""),
        (4, "", ""),
        (5, "Trailing", "Comedy"),
    ]
    assert [r["line"] for r in bad.collect()] == ["x::Bad id::Drama"]


def test_only_one_trailing_carriage_return_goes(spark):
    df = spark.createDataFrame([("f", 1, "1::A (2000)::Drama\r\r"), ("f", 2, "2::B (2000)::Drama\r")], "file string, line_no long, line string")
    rows, _ = lines.parse_movie_lines(df)
    assert [r["genres"] for r in rows.orderBy("line_no").collect()] == ["Drama\r", "Drama"]


def test_an_empty_drop_gives_no_rows(spark, folder):
    empty = spark.createDataFrame([], "file string, line_no long, line string")
    for name in ("rating_lines", "movie_lines"):
        empty.write.parquet(f"{folder}/{name}.parquet")
    assert ingest.ingest_ratings(spark, folder).count() == 0
    assert ingest.ingest_movies(spark, folder).count() == 0
