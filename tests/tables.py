"""Small input tables built by the tests, written like the real inputs."""

import os

from pyspark.sql import SparkSession

from cohortlens.sources.tables import SCHEMAS


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write each table as ``<folder>/<name>.parquet``; columns left out are NULL; all six always exist."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def csv_rows(text: str, ints=(), floats=()) -> list[dict]:
    """Rows from a small headed CSV block; empty fields are NULL."""
    lines = [ln for ln in text.strip().splitlines()]
    head = lines[0].split(",")
    out = []
    for ln in lines[1:]:
        vals = ln.split(",")
        r = {}
        for k, v in zip(head, vals):
            if v == "":
                r[k] = None
            elif k in ints:
                r[k] = int(v)
            elif k in floats:
                r[k] = float(v)
            else:
                r[k] = v
        out.append(r)
    return out
