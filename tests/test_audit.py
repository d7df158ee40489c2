"""Audit lines agree with the five bias analyses they roll up: same
severity, the first three flags, and the line text built from them."""

import pytest

from cinesift.plans import bias

ANALYSES = {
    "geographic_bias": bias.geographic_bias,
    "language_bias": bias.language_bias,
    "temporal_bias": bias.temporal_bias,
    "genre_bias": bias.genre_bias,
    "demographic_bias": bias.demographic_bias,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_lines_roll_up_analyses(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    lines = {r.analysis: r for r in bias.audit_lines(spark, root).collect()}
    assert set(lines) == set(ANALYSES)
    for name, job in ANALYSES.items():
        (a,) = job(spark, root).collect()
        flags = list(a.flags)[:3]
        row = lines[name]
        assert row.severity == a.severity
        assert list(row.flags) == flags
        text = f"{name[: -len('_bias')].upper()}: rated {a.severity}"
        if flags:
            text += ", because of " + "; ".join(flags)
        assert row.line == text
