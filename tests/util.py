import math

from pyspark.sql import DataFrame


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return v


def bag(rows) -> list:
    """Rows as a sorted list of normalised tuples (a multiset, order ignored)."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def rows_of(df: DataFrame) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def by_key(df: DataFrame, *keys: str) -> dict:
    out = {}
    for r in df.collect():
        d = r.asDict()
        out[tuple(d[k] for k in keys) if len(keys) > 1 else d[keys[0]]] = d
    return out
