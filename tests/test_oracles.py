"""Each job equals its independent DuckDB statement on the small and odd tables."""

import pytest

from tests.compare import compare, duckdb_connection
from tests.conftest import data_dir
from tidemark import jobs
from tidemark.oracles import oracle_queries

ORACLES = oracle_queries()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_oracle(spark, scale, name):
    base = data_dir(scale)
    df = getattr(jobs, name)(spark, base)
    want = duckdb_connection(base).execute(ORACLES[name]).fetchall()
    problems = compare(df.collect(), want, df.columns)
    assert not problems, "\n".join(problems[:3])
