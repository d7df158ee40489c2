"""Columns and helpers for marked spans of a text, shared by the scanners."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def count_of(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def masked(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with every span (start, end, label) replaced; overlapping spans become one."""
    parts, done = [], 0
    for start, end, label in sorted(spans):
        if start >= done:
            parts += [text[done:start], label]
        done = max(done, end)
    return "".join(parts) + text[done:]
