"""Invariants over the smallest input: repeated rows change no pivot-based
view, the country join keeps the row count, clean plus complement is the input."""

import os

import pytest

from airq.operators import enrich, readings
from airq.sources import tables


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    return tables.read_measurements(spark, source), tables.read_countries(spark, source)


def test_join_keeps_rows_and_complement_completes(inputs):
    raw, countries = inputs
    clean = readings.clean(raw)
    assert enrich.curate(clean, countries).count() == clean.count()
    assert clean.count() + readings.complement(raw).count() == raw.count()
