"""Discovery strategies as filters over the known films.

The harvester asks the film-metadata service for pages of films under six
strategies, each a set of predicates (genres required or excluded, origin
countries, a release-date window) and a sort order. Over a local film table
the same strategies are plain filters, all tested in one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six discovery strategies: name, sort key, and predicates (genre ids, ISO countries, ISO dates).
DISCOVERY_STRATEGIES = (
    {"name": "international_top_rated", "sort_by": "vote_average",
     "with_origin_country": ["FR", "DE", "JP", "KR", "IT", "ES", "IN"], "release_date_gte": "1990-01-01"},
    {"name": "recent_without_action", "sort_by": "popularity", "release_date_gte": "2015-01-01", "without_genres": [28]},
    {"name": "classic_most_voted", "sort_by": "vote_count", "release_date_gte": "1970-01-01", "release_date_lte": "2000-12-31"},
    {"name": "drama_top_rated", "sort_by": "vote_average", "with_genres": [18]},
    {"name": "animation_popular", "sort_by": "popularity", "with_genres": [16]},
    {"name": "documentary_top_rated", "sort_by": "vote_average", "with_genres": [99]},
)

def strategy_predicate(spec: dict) -> Column:
    """Predicate of one strategy over a film row (genre_ids, origin_country, release_date).

    Required genres must all be present, excluded genres must all be absent,
    the origin country must be one of the listed ones, and the release date
    (parsed; unparsable dates fail a date bound) must lie in the window.
    """
    ids = F.coalesce(F.col("genre_ids"), F.array().cast("array<int>"))
    countries = F.coalesce(F.col("origin_country"), F.array().cast("array<string>"))
    released = F.try_to_date(F.col("release_date"), "yyyy-MM-dd")
    cond = F.lit(True)
    for g in spec.get("with_genres", []):
        cond = cond & F.array_contains(ids, F.lit(g))
    for g in spec.get("without_genres", []):
        cond = cond & ~F.array_contains(ids, F.lit(g))
    if spec.get("with_origin_country"):
        cond = cond & F.arrays_overlap(countries, F.array(*[F.lit(c) for c in spec["with_origin_country"]]))
    if spec.get("release_date_gte"):
        cond = cond & F.coalesce(released >= F.to_date(F.lit(spec["release_date_gte"])), F.lit(False))
    if spec.get("release_date_lte"):
        cond = cond & F.coalesce(released <= F.to_date(F.lit(spec["release_date_lte"])), F.lit(False))
    return cond


def strategy_candidates(films: DataFrame, strategies=DISCOVERY_STRATEGIES) -> DataFrame:
    """(strategy, api_id, title, sort_value): every film that a strategy finds.

    ``films`` has one row per film with api_id, title, genre_ids,
    origin_country, release_date, popularity, vote_average and vote_count.
    A higher sort value comes first in a strategy; films without one are left out.
    All strategies are tested in one pass over the films, without a shuffle.
    """
    found = []
    for spec in strategies:
        key = F.col(spec["sort_by"]).cast("double")
        hit = F.struct(F.lit(spec["name"]).alias("strategy"), key.alias("sort_value"))
        found.append(F.when(strategy_predicate(spec) & key.isNotNull(), hit))
    each = films.select("api_id", "title", F.explode(F.array_compact(F.array(*found))).alias("hit"))
    return each.select("hit.strategy", "api_id", "title", "hit.sort_value")
