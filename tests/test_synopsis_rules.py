"""Sentence and completeness rules against a plain-Python reading of each record."""

import re

import pytest

from cinesift.plans import quality


def plain_rules(record):
    found, text, md = set(), (record["synopsis"] or "").strip(" "), record["metadata"]
    if text:
        parts = re.split("[.!?]+", text)
        short = sum(len(p.strip(" ")) < 10 for p in parts)
        found |= {"single_sentence"} if len(parts) < 2 else set()
        found |= {"short_sentences"} if short > len(parts) * 0.3 else set()
    if md is not None:
        found |= {"tmdb_id_missing"} if not md["tmdb_id"] else set()
        found |= {"imdb_id_missing"} if not md["imdb_id"] else set()
        found |= {"budget_only_revenue"} if md["budget"] is None and md["revenue"] is not None else set()
        found |= {"revenue_only_budget"} if md["revenue"] is None and md["budget"] is not None else set()
        found |= {"runtime_unknown"} if md["runtime"] is None else set()
        found |= {"no_companies"} if not md["production_companies"] else set()
        found |= {"rating_unknown"} if md["content_rating"] == "Unknown" else set()
    return found


RULES = plain_rules({"synopsis": "a", "metadata": dict.fromkeys(("tmdb_id", "imdb_id", "runtime", "production_companies", "budget"), None) | {"revenue": 1, "content_rating": "Unknown"}})
RULES |= {"revenue_only_budget", "single_sentence", "short_sentences"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rules_match_python(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {}
    issues = quality.record_quality_issues(spark, root)
    for r in issues.where(issues.rule.isin(*RULES)).select("record_id", "rule").distinct().collect():
        got.setdefault(r.record_id, set()).add(r.rule)
    records = spark.read.parquet(f"{root}/catalog_records.parquet").select("record_id", "synopsis", "metadata").collect()
    want = {r.record_id: found for r in records if (found := plain_rules(r.asDict(recursive=True)))}
    assert got == want
