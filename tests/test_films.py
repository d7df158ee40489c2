"""Films behind submitted records, on small made-up rows."""

from datetime import datetime, timedelta

from cinesift.sources import films

RECORD = (
    "record_id long, movie_id string, submitted_at timestamp, title string, synopsis string, release_year int, genres array<string>, "
    "metadata struct<tmdb_id long, imdb_id string, original_language string, origin_country string, budget long, revenue long, runtime int>"
)
DETAIL = (
    "api_id long, fetched_at timestamp, title string, imdb_id string, original_language string, origin_country array<string>, "
    "release_date string, runtime int, budget long, revenue long, genres array<struct<id int, name string>>"
)
START = datetime(2025, 1, 1)


def record(number, movie_id=None, day=0, title=None, synopsis=None, year=None, genres=None, **metadata):
    names = ("tmdb_id", "imdb_id", "original_language", "origin_country", "budget", "revenue", "runtime")
    inner = tuple(metadata.get(name) for name in names) if metadata else None
    return (number, movie_id, START + timedelta(days=day), title, synopsis, year, genres, inner)


def test_ids_of_one_kind_join_records_into_films(spark):
    rows = [
        record(5, " m1 ", tmdb_id=9),
        record(3, "m1"),
        record(8, "m2", tmdb_id=9, imdb_id="tt1234567"),
        record(2, None, imdb_id="tt1234567"),
        record(9, None, imdb_id="tt1234567\n"),  # not an exact id
        record(4, "9"),  # equals the other record's tmdb_id, which is of another kind
        record(6, "  ", tmdb_id=0),
        record(7),
    ]
    found = {r.record_id: tuple(r)[1:] for r in films.film_identity(spark.createDataFrame(rows, RECORD)).collect()}
    joined = (2, 4, ["movie_id"])
    assert found == {n: joined for n in (2, 3, 5, 8)} | {n: (n, 1, []) for n in (4, 6, 7, 9)}


def test_each_field_comes_from_the_newest_row_where_it_is_usable(spark):
    plot = "A lighthouse keeper finds a map and follows it to the far end of the coast."
    rows = [
        record(1, "m1", 0, "The  Map", plot, 1990, ["Drama", " "], runtime=90, budget=5),
        record(2, "m1", 1, "TBD", "Coming soon: " + plot, 1800, [" "], runtime=0, budget=7),
        record(3, "m1", 1, " ", "short", None, None),
        record(4, "m2", 1),
        record(5, " ", 1, "No id"),
    ]
    found = {r.movie_id: r for r in films.merged_film_records(spark.createDataFrame(rows, RECORD)).collect()}
    assert set(found) == {"m1", "m2"}
    assert tuple(found["m1"])[1:8] == ("The Map", plot, 1990, ["Drama", " "], 90, 7, None)
    assert found["m1"].origins == {"title": 1, "synopsis": 1, "release_year": 1, "genres": 1, "runtime": 1, "budget": 2}
    assert tuple(found["m2"])[1:] == (None,) * 7 + ({},)


def test_disagreements_with_the_service(spark):
    records = [
        record(1, "m1", 0, " Map ", None, 1990, ["Drama", "Action", "Drama"], tmdb_id=1, origin_country="US", budget=-1, runtime=90),
        record(2, "m2", 0, "Lost", tmdb_id=2),
        record(3, "m3", 0, "No film id", tmdb_id=0),
    ]
    details = [
        (1, START, "Older", None, "en", None, None, None, None, None, None),
        (1, START + timedelta(days=1), "Map", "", "en", ["FR", "US"], "1990-02-30", 0, 0, 3, [(1, "Action"), (2, " Drama"), (3, None)]),
    ]
    found = films.catalog_api_conflicts(spark.createDataFrame(records, RECORD), spark.createDataFrame(details, DETAIL))
    assert sorted(map(tuple, found.collect())) == [
        ("m1", "country", "US", "FR", "differs"),
        ("m1", "language", None, "en", "api_only"),
        ("m1", "revenue", None, "3", "api_only"),
        ("m1", "runtime", "90", None, "catalog_only"),
        ("m2", "film", None, None, "catalog_only"),
    ]
