"""Every job with reference SQL returns exactly what DuckDB computes from the SQL."""

from __future__ import annotations

import decimal
import json
import math
import os

import duckdb
import pytest

from snapcast import jobs
from snapcast.oracle import ORACLE_SQL

TABLES = ["stream_files", "user_files", "game_files", "api_pages", "lookup_calls"]


@pytest.fixture(scope="module")
def folder(tables_root):
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: [(x is None, str(x)) for x in r])


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, duck, folder, name):
    got = getattr(jobs, name)(spark, folder)
    rel = duck.execute(ORACLE_SQL[name])
    assert got.columns == [d[0] for d in rel.description]
    assert _sorted(got.collect()) == _sorted(rel.fetchall())


def test_flatten_matches_parsed_json(spark, duck, folder):
    got = {(r.table_name, r.source_file, r.loaded_at, r.position): json.loads(r.element)
           for r in jobs.flatten_raw_records(spark, folder).collect()}
    from snapcast.plans.monitoring import LANDED_SQL

    sql = f"""
    SELECT DISTINCT table_name, source_file, loaded_at, position, CAST(e AS VARCHAR) AS e FROM (
      SELECT table_name, source_file, loaded_at, unnest(json_extract(raw_json, '$[*]')) AS e,
             unnest(range(CAST(json_array_length(raw_json) AS BIGINT))) AS position
      FROM ({LANDED_SQL})
      WHERE CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'ARRAY' ELSE false END)
    """
    want = {(t, s, l, p): json.loads(e) for t, s, l, p, e in duck.execute(sql).fetchall()}
    assert got == want
