"""Raw table access with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmart.schemas import RAW_SCHEMAS
from cardmart.sources.json_files import read_json


def conform(df: DataFrame, schema: T.StructType, keep_extra: bool = True) -> DataFrame:
    """Give ``df`` the declared columns and types, in declared order.

    A missing declared column is an error; columns the schema does not name are kept after
    the declared ones (``keep_extra``), so unmapped source fields flow through untouched.
    """
    missing = [name for name in schema.fieldNames() if name not in df.columns]
    if missing:
        raise ValueError(f"columns {missing} are missing")
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    if keep_extra:
        named = {f.name for f in schema.fields}
        cols += [F.col(c) for c in df.columns if c not in named]
    return df.select(*cols)


def read_raw(spark: SparkSession, data_dir: str, name: str, keep_extra: bool = False,
             file_format: str = "parquet") -> DataFrame:
    """Read the raw table ``name`` with its schema, from ``<data_dir>/<name>.parquet`` or from JSON
    at ``<data_dir>/<name>.json``: ``file_format`` is "json" for files that hold one array each, and
    "json_lines" for files with a record on each line."""
    if file_format in ("json", "json_lines"):
        return read_json(spark, f"{data_dir.rstrip('/')}/{name}.json", RAW_SCHEMAS[name], keep_extra=keep_extra,
                         multi_line=file_format == "json")
    if file_format != "parquet":
        raise ValueError(f"file_format must be parquet, json or json_lines, got {file_format!r}")
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return conform(df, RAW_SCHEMAS[name], keep_extra=keep_extra)
