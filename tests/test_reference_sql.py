"""Every query with reference SQL returns the same rows as the SQL run in DuckDB.

Run on a regular scale and on the small table set with nulls, repeated rows
and repeated keys.
"""

import pytest

from conftest import assert_same, duck_for
from fleetlake.catalog import job
from fleetlake.oracles import reference_sql

SQL = reference_sql()
_CONNECTIONS = {}


def _duck(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck_for(folder)
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(name, tables, spark, data_root):
    folder = f"{data_root}/{tables}"
    expected = _duck(folder).sql(SQL[name]).df()
    assert_same(job(name)(spark, folder), expected, f"{name}@{tables}")
