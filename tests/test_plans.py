"""Physical plans: one parse per shred, no shuffle in it, no cartesian product anywhere."""

import contextlib
import io
import re

import pytest
from formshred.plans import incidents, reporting


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def operators(text: str, name: str) -> int:
    """How many operators of a kind the formatted plan details list."""
    return len(re.findall(rf"^\(\d+\) {name}\b", text, flags=re.M))


def test_anchor_filters_reach_the_scan(spark, sf001):
    text = plan_text(reporting.va_incident(spark, sf001))
    assert "EqualTo(tag,CompoundRecord)" in text and "EqualTo(source_table,forms_va)" in text
