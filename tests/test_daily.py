"""Daily movie effects from per-day changes, against a full rebuild of every day in plain Python."""

from __future__ import annotations

import datetime as dt

from halfstar.plans.daily import daily_effects

CLEAN = [
    (1, 10, 4.0, 1000), (1, 11, 2.0, 1000), (2, 10, 3.0, 1000), (3, 12, 5.0, 1000), (4, 11, 1.0, 1000),
]
DAY0 = dt.datetime(2009, 1, 8)


def _at(day: int, seconds: int) -> dt.datetime:
    return DAY0 + dt.timedelta(days=day, seconds=seconds)


# event_id, userId, movieId, rating, day, seconds into the day
EVENTS = [
    (1, 1, 10, 1.0, 0, 10),  # newer than the clean row: wins from day 0
    (2, 2, 10, 5.0, 0, 20),
    (3, 2, 10, 2.0, 0, 30),  # same day, later: wins over event 2
    (4, 5, 12, 4.0, 1, 5),  # new pair
    (5, 1, 10, 3.0, 2, 5),  # later day: replaces event 1
    (6, 3, 12, 1.0, -20000, 0),  # rated long before: loses to the clean row
    (7, 6, 13, 2.5, 2, 7),  # new movie
]


def brute(lam: float):
    days = sorted({DAY0.date() + dt.timedelta(days=e[4]) for e in EVENTS})
    out = {}
    for d in days:
        rows = {(u, m): (t, r) for u, m, r, t in CLEAN}
        for _, u, m, r, day, sec in EVENTS:
            when = _at(day, sec)
            if when.date() <= d:
                t = int((when - dt.datetime(1970, 1, 1)).total_seconds())
                rows[(u, m)] = max(rows.get((u, m), (t, r)), (t, r))
        mu = sum(r for _, r in rows.values()) / len(rows)
        rated = {e[2] for e in EVENTS if _at(e[4], e[5]).date() == d}
        for m in rated:
            vals = [r for (u, mm), (_, r) in rows.items() if mm == m]
            out[(d, m)] = (mu, sum(v - mu for v in vals) / (len(vals) + lam), len(vals))
    return out


def test_daily_effects_equal_a_full_rebuild_per_day(spark):
    clean = spark.createDataFrame(CLEAN, "userId long, movieId long, rating double, timestamp long")
    events = spark.createDataFrame(
        [(e, u, m, r, _at(day, sec)) for e, u, m, r, day, sec in EVENTS],
        "event_id long, userId long, movieId long, rating double, rated_at timestamp_ntz",
    )
    got = {(r["day"], r["movieId"]): (r["mu"], r["b_i"], r["n_i"]) for r in daily_effects(clean, events, 4.75).collect()}
    want = brute(4.75)
    assert set(got) == set(want)
    for k, (mu, b, n) in want.items():
        assert got[k][2] == n
        assert abs(got[k][0] - mu) < 1e-12 and abs(got[k][1] - b) < 1e-12
