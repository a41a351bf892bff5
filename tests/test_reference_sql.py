"""Every job whose result can be stated in SQL equals its DuckDB reference
query, on the smallest input and on the copy with nulls and repeated rows."""

import os

import pytest

from airq.plans import analytics, incremental, metrics, readings, stations, tables, uploads
from tests.compare import assert_same_rows, duckdb_connection

MODULES = (analytics, readings, stations, metrics, uploads, tables, incremental)


def _jobs():
    out = []
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and hasattr(module, name[:-4].lower()):
                out.append((module.__name__.rsplit(".", 1)[1], name[:-4].lower()))
    return out


JOBS = _jobs()
INPUTS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def connections(data_dir):
    cons = {}
    for name in INPUTS:
        path = os.path.join(data_dir, name)
        if os.path.isdir(path):
            con = duckdb_connection(path)
            con.execute("SET TimeZone = 'America/St_Johns'")
            cons[name] = (path, con)
    return cons


def test_every_job_has_a_reference():
    assert len(JOBS) >= 55


@pytest.mark.parametrize("scale", INPUTS)
@pytest.mark.parametrize("module_name,job", JOBS)
def test_job_equals_reference(spark, connections, scale, module_name, job):
    if scale not in connections:
        pytest.skip(f"no {scale} input")
    source_dir, con = connections[scale]
    module = {m.__name__.rsplit(".", 1)[1]: m for m in MODULES}[module_name]
    df = getattr(module, job)(spark, source_dir)
    assert_same_rows(df, con, getattr(module, job.upper() + "_SQL"))
