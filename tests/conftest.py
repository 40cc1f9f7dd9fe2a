import math
import os
import tempfile
from datetime import date, datetime, timezone

import duckdb
import pandas as pd
import pytest

from fleetlake.session import build_session
from fleetlake.sources.tables import TABLES



@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.default.parallelism": "4",
        },
    )
    if not s.conf.get("spark.checkpoint.dir", None):
        d = tempfile.mkdtemp(prefix="fleetlake-test-")
        s.conf.set("spark.checkpoint.dir", d)
        s.sparkContext.setCheckpointDir(d)
    s.sparkContext.setLogLevel("ERROR")
    yield s


def duck_for(folder: str):
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf):
    return duck_for(sf)


def norm(v):
    """A hashable, comparable form of one value."""
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, date):
        return datetime(v.year, v.month, v.day)
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and all(isinstance(x, tuple) for x in v):
            return tuple(sorted((norm(k), norm(x)) for k, x in v))
        return tuple(norm(x) for x in v)
    if hasattr(v, "item"):
        return norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row):
    def k(v):
        if isinstance(v, float):
            return f"{v:.4g}"
        if isinstance(v, tuple):
            return tuple(k(x) for x in v)
        return v

    return repr(k(row))


def rows_of(pdf: pd.DataFrame, cols):
    return sorted((tuple(norm(x) for x in r) for r in pdf[cols].itertuples(index=False, name=None)), key=_sort_key)


def spark_rows(df):
    cols = df.columns
    pdf = pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=cols)
    return cols, rows_of(pdf, cols) if len(pdf) else []


def close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, duck_pdf, label=""):
    cols, left = spark_rows(spark_df)
    assert list(duck_pdf.columns) == cols, f"{label}: columns {list(duck_pdf.columns)} != {cols}"
    right = rows_of(duck_pdf, cols) if len(duck_pdf) else []
    bad = [(a, b) for a, b in zip(left, right) if not close(a, b)]
    if len(left) != len(right) or bad:
        raise AssertionError(f"{label}: {len(left)} spark rows vs {len(right)} sql rows; first differences: {bad[:4]}")
