"""File drops read back exactly what was written: a JSON array, JSON lines
and CSV, the preferred file of a folder, and the first existing path."""

import json

import pytest

from cinesift.sources.files import read_drop, read_drop_folder, read_first_available, read_json_array

SCHEMA = "movie_id string, title string, release_year int, genres array<string>"

# Made-up records for the test, including a null title, an empty genre list and an accented title.
ROWS = [
    {"movie_id": "m1", "title": "Première", "release_year": 1999, "genres": ["Drama"]},
    {"movie_id": "m2", "title": None, "release_year": None, "genres": []},
    {"movie_id": "m3", "title": "  spaced  ", "release_year": 2050, "genres": ["Sci-Fi", "Drama"]},
]


def _tuples(df):
    return sorted((r.movie_id, r.title, r.release_year, tuple(r.genres or ())) for r in df.collect())


def _want():
    return sorted((r["movie_id"], r["title"], r["release_year"], tuple(r["genres"])) for r in ROWS)


def test_json_array_round_trip(spark, tmp_path):
    p = tmp_path / "movies.json"
    p.write_text(json.dumps(ROWS, ensure_ascii=False, indent=2), encoding="utf-8")
    assert _tuples(read_json_array(spark, str(p), SCHEMA)) == _want()


def test_folder_prefers_json_then_csv(spark, tmp_path):
    d = tmp_path / "drop"
    d.mkdir()
    (d / "movies.jsonl").write_text("\n".join(json.dumps(r, ensure_ascii=False) for r in ROWS), encoding="utf-8")
    assert _tuples(read_drop_folder(spark, str(d), SCHEMA)) == _want()
    (d / "movies.json").write_text(json.dumps(ROWS[:1], ensure_ascii=False), encoding="utf-8")
    assert _tuples(read_drop_folder(spark, str(d), SCHEMA)) == _want()[:1]


def test_csv_drop(spark, tmp_path):
    p = tmp_path / "movies.csv"
    p.write_text("movie_id,title,release_year\nm1,Première,1999\nm2,,\n", encoding="utf-8")
    rows = sorted(tuple(r) for r in read_drop(spark, str(p), "movie_id string, title string, release_year int").collect())
    assert rows == [("m1", "Première", 1999), ("m2", None, None)]


def test_first_available_falls_back_and_fails_loudly(spark, tmp_path):
    backup = tmp_path / "backup.json"
    backup.write_text(json.dumps(ROWS, ensure_ascii=False), encoding="utf-8")
    df = read_first_available(spark, [str(tmp_path / "missing.json"), str(backup)], SCHEMA)
    assert _tuples(df) == _want()
    with pytest.raises(FileNotFoundError):
        read_first_available(spark, [str(tmp_path / "a.json"), str(tmp_path / "b.json")], SCHEMA)
