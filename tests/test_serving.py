"""Credits and list tables of a release: newest fetches, repeats, and what is moved to build them."""

from datetime import datetime

from cinesift.sources import serving

CREDITS = "api_id bigint, fetched_at timestamp, cast array<struct<person_id: bigint, name: string>>, crew array<struct<person_id: bigint, job: string, department: string>>"
FILMS = "api_id bigint, keywords array<struct<id: int, name: string>>"
OLD, NEW = datetime(2024, 1, 1), datetime(2024, 2, 1)


def made_up_credits(spark):
    producer = (3, "Producer", "Production")
    rows = [
        (1, OLD, [(9, "Gone")], [(9, "Director", "Directing")]),
        (1, NEW, [(1, "A"), (1, "A again"), (None, "Unknown"), None], [producer, (3, "executive producer", "production"), (4, " ", "Art"), (5, None, "Art")]),
        (1, NEW, [(2, "B"), (1, "A")], [producer, (1, "Actor", "Acting"), None]),  # fetched at the same time
        (2, NEW, None, []),
        (3, OLD, [], [(6, "editor", None)]),
        (None, NEW, [(7, "No film")], None),
        (4, None, [(8, "No time")], None),
    ]
    return spark.createDataFrame(rows, CREDITS)


def test_newest_credits_count_once(spark):
    got = sorted(map(tuple, serving.standardised_credits(made_up_credits(spark)).collect()))
    assert got == [
        (1, 1, "Actor", "Acting", "actor"),
        (1, 1, "Actor", "Crew", "producer"),
        (1, 2, "Actor", "Acting", "actor"),
        (1, 3, "Producer", "Production", "producer"),
        (3, 6, "Editor", "Crew", "editor"),
    ]


def test_a_film_has_each_keyword_once(spark):
    films = spark.createDataFrame([
        (1, [(5, "space"), (5, None), (5, "Space"), (6, None), (None, "no id"), None]), (2, None), (3, []), (4, [(5, "space")]),
    ], FILMS)
    found = serving._linked(films, "keywords", "keyword_id")
    assert sorted(map(tuple, found.collect())) == [(1, 5, "Space"), (1, 6, None), (4, 5, "space")]
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
