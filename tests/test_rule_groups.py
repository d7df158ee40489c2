"""Crew and genre-runtime rules equal a plain-Python reading of each record,
on the regular tables and on the odd ones (empty or null lists, repeated
people, null jobs and departments, null metadata)."""

import pytest

from cinesift.functions import domains as dom
from cinesift.plans import quality


def _expected_department(job):
    if job is None:
        return None
    lj = job.lower()
    for dept, jobs in dom.DEPARTMENT_JOBS:
        if any(j.lower() in lj for j in jobs):
            return dept
    return None


def brute_crew(rec):
    crew = rec["crew"] or []
    out = []
    if not crew:
        return [("no_crew", "info", 1)]
    jobs = {m["job"] for m in crew if m["job"] is not None}
    missing = [j for j in dom.ESSENTIAL_JOBS if j not in jobs]
    if missing:
        out.append(("missing_key_jobs", "warning", len(missing)))
    sigs = [(m["name"].lower(), m["job"].lower()) for m in crew if m["name"] is not None and m["job"] is not None]
    if len(sigs) > len(set(sigs)):
        out.append(("repeated_member", "warning", len(sigs) - len(set(sigs))))
    mism = sum(1 for m in crew if _expected_department(m["job"]) is not None and _expected_department(m["job"]) != m["department"])
    if mism:
        out.append(("department_mismatch", "warning", mism))
    return out


def brute_genre_runtime(rec):
    md = rec["metadata"]
    rt = None if md is None else md["runtime"]
    genres = rec["genres"] or []
    first = genres[0] if genres else None
    if rt is None or rt < 1 or first not in dom.GENRE_RUNTIME_RANGES:
        return []
    lo, hi = dom.GENRE_RUNTIME_RANGES[first]
    if rt < lo:
        return [("runtime_below_genre", "info", f"Runtime is below the usual range for {first} ({lo}-{hi}m)")]
    if rt > hi:
        return [("runtime_above_genre", "info", f"Runtime is above the usual range for {first} ({lo}-{hi}m)")]
    return []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crew_rules_match_python(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = sorted((r.record_id, r.rule, r.severity, r.n) for r in quality.crew_issues(spark, root).collect())
    recs = spark.read.parquet(f"{root}/catalog_records.parquet").select("record_id", "crew").collect()
    want = sorted((r["record_id"], *x) for r in recs for x in brute_crew(r.asDict(recursive=True)))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_genre_runtime_rules_match_python(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = sorted((r.record_id, r.rule, r.severity, r.message) for r in quality.genre_runtime_expectations(spark, root).collect())
    recs = spark.read.parquet(f"{root}/catalog_records.parquet").select("record_id", "genres", "metadata").collect()
    want = sorted((r["record_id"], *x) for r in recs for x in brute_genre_runtime(r.asDict(recursive=True)))
    assert got == want
