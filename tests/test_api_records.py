"""Older-contract records from API responses equal a plain-Python mapping of
the latest detail and credit response per film, on the regular and the odd
tables (re-fetched films, missing credits, empty or odd dates)."""

import pytest

from cinesift.functions import domains as dom
from cinesift.plans import sources


def _latest(rows):
    out = {}
    for r in rows:
        if r["api_id"] not in out or r["fetched_at"] > out[r["api_id"]]["fetched_at"]:
            out[r["api_id"]] = r
    return out


def _year(s):
    if s is None:
        return None
    try:
        return int(s.split("-")[0].strip())
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_v10_match_python(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {
        r.movie_id: (r.title, r.synopsis, r.release_year, tuple(r.genres), None if r.cast is None else len(r.cast),
                     None if r.crew is None else tuple((m.job, m.role) for m in r.crew), r.metadata.country)
        for r in sources.api_detail_to_record_v10(spark, root).collect()
    }
    details = _latest([r.asDict(recursive=True) for r in spark.read.parquet(f"{root}/film_details.parquet").collect()])
    credits = _latest([r.asDict(recursive=True) for r in spark.read.parquet(f"{root}/film_credits.parquet").collect()])
    want = {}
    for api_id, d in details.items():
        c = credits.get(api_id, {})
        title, syn, year = d["title"] or "", d["overview"] or "", _year(d["release_date"])
        genres = tuple(dict.fromkeys(g["name"] if g["name"] in dom.V10_GENRES else "Other" for g in d["genres"] or []))
        if not (title != "" and len(syn) > 50 and year not in (None, 0) and genres):
            continue
        cast = c.get("cast")
        crew = c.get("crew")
        want[str(api_id)] = (
            title, syn, year, genres, None if cast is None else len(cast),
            None if crew is None else tuple((m["job"], dom.V10_JOB_ROLES.get((m["job"] or "").lower(), "producer")) for m in crew),
            (d["origin_country"] or [None])[0] or "US",
        )
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_v11_match_python(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {
        r.movie_id: (r.title, r.release_year, tuple(r.genres), len(r.cast), tuple(m.gender for m in r.cast),
                     len(r.crew), r.metadata.origin_country, r.metadata.budget, r.metadata.revenue, r.ratings["count"])
        for r in sources.api_detail_to_record_v11(spark, root).collect()
    }
    details = _latest([r.asDict(recursive=True) for r in spark.read.parquet(f"{root}/film_details.parquet").collect()])
    credits = _latest([r.asDict(recursive=True) for r in spark.read.parquet(f"{root}/film_credits.parquet").collect()])
    want = {}
    for api_id, d in details.items():
        c = credits.get(api_id, {})
        cast, crew = c.get("cast") or [], c.get("crew") or []
        want[str(api_id)] = (
            d["title"] or "", _year(d["release_date"]),
            tuple(g["name"] if g["name"] in dom.STANDARD_GENRES else dom.OTHER_GENRE for g in d["genres"] or []),
            len(cast), tuple(dom.GENDER_CODES.get(m["gender"], "unknown") if m["gender"] is not None else None for m in cast),
            len(crew), ((d["origin_country"] or [None])[0] or "US"),
            d["budget"] if d["budget"] > 0 else None, d["revenue"] if d["revenue"] > 0 else None, d["vote_count"],
        )
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_v10_keep_to_the_genres_and_languages_of_their_contract(spark, data_dir, folder):
    records = sources.api_detail_to_record_v10(spark, f"{data_dir}/{folder}").select("genres", "metadata.language").collect()
    assert {g for r in records for g in r.genres} <= set(dom.V10_GENRES)
    assert {r.language for r in records} <= set(dom.V10_LANGUAGES) and len(records) > 100
