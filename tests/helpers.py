import math
from collections import Counter

import duckdb


def duck(source_dir: str, names: list[str], sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{source_dir}/{n}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def as_bag(rows, cols=None):
    out = Counter()
    for r in rows:
        vals = [r[c] for c in cols] if cols is not None and hasattr(r, "asDict") else list(r)
        out[tuple(_norm(v) for v in vals)] += 1
    return out


def assert_same_rows(spark_df, duck_cols, duck_rows):
    got = as_bag(spark_df.select(*duck_cols).collect())
    want = as_bag(duck_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
