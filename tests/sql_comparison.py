"""Compares Spark results with DuckDB statements over the same tables."""

import os

import duckdb

TABLES = ["sales_daily", "catalog_items", "categories", "shops", "requests", "city_sizes", "work_calendar",
          "name_translations"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_for(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def normalise(pdf, columns):
    import math

    def norm(v):
        if v is None:
            return None
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
            v = v.tolist()
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        if hasattr(v, "isoformat"):
            text = str(v)
            # A calendar date and a midnight timestamp of that day compare equal.
            return text[:10] if text.endswith("00:00:00") or len(text) == 10 else text
        if hasattr(v, "item"):
            return norm(v.item())
        return v
    rows = [tuple(norm(r[c]) for c in columns) for r in pdf.to_dict("records")]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            if not isinstance(x, tuple) else (False, "t", str(x)) for x in r))


def assert_same_rows(spark_df, duck_con, sql):
    cols = spark_df.columns
    got = normalise(spark_df.toPandas(), cols)
    want_pdf = duck_con.execute(sql).df()
    assert list(want_pdf.columns) == cols, f"columns differ: {list(want_pdf.columns)} vs {cols}"
    want = normalise(want_pdf, cols)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert same_value(a, b), f"row {i} differs: spark {a} vs sql {b}"


def same_value(a, b) -> bool:
    """Equality with a relative tolerance on floats, element by element in tuples."""
    import math
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    return a == b
