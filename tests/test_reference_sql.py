"""Jobs whose result plain SQL can state, compared with that SQL run by DuckDB."""

from __future__ import annotations

import os
from importlib.resources import files

import duckdb
import pytest

from geoconcord.plans import jobs

TABLES = ["occ_features", "env_wells", "sp_report", "well_records"]
CASES = [
    ("sp_report_ingest", "sources/sp_report_ingest.sql"),
    ("key_format_audit", "operators/key_format_audit.sql"),
    ("bronze_source_counts", "plans/bronze_source_counts.sql"),
]


@pytest.mark.parametrize("name,path", CASES)
@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_job_equals_reference_sql(spark, data_root, name, path, size):
    d = os.path.join(data_root, size)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    want = sorted(con.execute(files("geoconcord").joinpath(path).read_text()).fetchall(), key=repr)
    got = sorted((tuple(r) for r in getattr(jobs, name)(spark, d).collect()), key=repr)
    assert got == want
