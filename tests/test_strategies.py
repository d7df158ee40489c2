"""Discovery strategies over a film table equal a plain-Python filter, sort
and cut per strategy, on made-up films with odd dates, empty country lists,
missing genres and tied sort values."""

import datetime as dt

import numpy as np

from cinesift.operators.strategies import DISCOVERY_STRATEGIES, strategy_candidates

SCHEMA = (
    "api_id bigint, title string, genre_ids array<int>, origin_country array<string>, release_date string, "
    "popularity double, vote_average double, vote_count bigint"
)


def _films():
    rng = np.random.default_rng(11)
    dates = ["1965-05-01", "1970-01-01", "1999-12-31", "2000-12-31", "2001-01-01", "2015-01-01", "2019-13-01",
             "2019-2-30", "", None, "1995", "2020-06-15"]
    genres = [[18], [16], [99], [28, 18], [28], [], None, [16, 99], [18, 16]]
    countries = [["FR"], ["US"], [], None, ["JP", "US"], ["KR"], ["IN"], ["us"]]
    rows = []
    for i in range(300):
        rows.append((
            i, f"Film {i}", genres[i % len(genres)], countries[i % len(countries)], dates[i % len(dates)],
            float(rng.integers(0, 20)), None if i % 37 == 0 else float(rng.integers(0, 10)), int(rng.integers(0, 50)),
        ))
    return rows


def _date(s):
    try:
        y, m, d = s.split("-")
        if len(y) != 4 or len(m) != 2 or len(d) != 2:
            return None
        return dt.date(int(y), int(m), int(d))
    except (AttributeError, ValueError):
        return None


def _brute(rows, k):
    out = {}
    for spec in DISCOVERY_STRATEGIES:
        keep = []
        for r in rows:
            api_id, title, gids, countries, date, pop, avg, cnt = r
            gids, countries = gids or [], countries or []
            d = _date(date)
            if any(g not in gids for g in spec.get("with_genres", [])):
                continue
            if any(g in gids for g in spec.get("without_genres", [])):
                continue
            if spec.get("with_origin_country") and not set(countries) & set(spec["with_origin_country"]):
                continue
            if spec.get("release_date_gte") and (d is None or d < dt.date.fromisoformat(spec["release_date_gte"])):
                continue
            if spec.get("release_date_lte") and (d is None or d > dt.date.fromisoformat(spec["release_date_lte"])):
                continue
            v = {"popularity": pop, "vote_average": avg, "vote_count": cnt}[spec["sort_by"]]
            if v is None:
                continue
            keep.append((-float(v), api_id))
        keep.sort()
        out[spec["name"]] = [(i + 1, a) for i, (_, a) in enumerate(keep[:k])]
    return out


def test_strategies_match_python(spark):
    rows = _films()
    films = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in strategy_candidates(films).collect():
        got.setdefault(r.strategy, []).append((-r.sort_value, r.api_id))
    ranked = {s: [(i, a) for i, (_, a) in enumerate(sorted(v), 1)] for s, v in got.items()}
    assert ranked == {s: v for s, v in _brute(rows, len(rows)).items() if v}


def test_no_strategy_is_cut_short(spark):
    films = spark.range(3000).selectExpr(
        "id api_id", "'t' title", "array(16, 18) genre_ids", "array('FR') origin_country", "'1995-01-01' release_date",
        "1D popularity", "1D vote_average", "1L vote_count",
    )
    counts = {r.strategy: r["count"] for r in strategy_candidates(films).groupBy("strategy").count().collect()}
    assert counts and set(counts.values()) == {3000}
