"""Compare a Spark query with its DuckDB reference SQL over the same folder of tables."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIGITS = 8


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, DIGITS) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], Counter]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = df.select(*cols).collect()
    return df.columns, Counter(tuple(_norm(x) for x in r) for r in rows)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    outer = []
    for n, t in zip(names, types):
        if t.startswith("TIMESTAMP"):
            outer.append(f'epoch_us("{n}") AS "{n}"')
        elif t == "DATE":
            outer.append(f'CAST("{n}" AS VARCHAR) AS "{n}"')
        else:
            outer.append(f'"{n}"')
    rows = con.sql(f"SELECT {', '.join(outer)} FROM ({sql}) q").fetchall()
    return names, Counter(tuple(_norm(x) for x in r) for r in rows)


def compare(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> str | None:
    """None when equal as multisets of rows; otherwise a short description of the difference."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    if s_rows == d_rows:
        return None
    only_s, only_d = s_rows - d_rows, d_rows - s_rows
    return (f"rows differ: spark {sum(s_rows.values())} vs sql {sum(d_rows.values())}; "
            f"only spark {sum(only_s.values())} e.g. {list(only_s)[:2]}; "
            f"only sql {sum(only_d.values())} e.g. {list(only_d)[:2]}")
