"""Delivered JSON files: arrays of records, possibly indented over many lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmart.session import new_run_dir


def json_objects(text: Column) -> Column:
    """The elements, as JSON text, of a text that is as a whole one JSON array of objects; NULL for any other.

    Spark's parsers stop at the end of the first value. Inside an array, followed by the text's own
    digest, a text with anything after its value no longer gives exactly these two elements."""
    digest = F.sha2(text, 256)
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(',["'), digest, F.lit('"]]')), "array<array<string>>")
    objects = F.get(parts, F.lit(0))
    whole = (F.size(parts) == 2) & (F.get(F.get(parts, F.lit(1)), F.lit(0)) == digest)
    return F.when(whole & F.forall(objects, lambda o: F.coalesce(o.startswith("{"), F.lit(False))), objects)


def count_json_objects(spark: SparkSession, path: str | list[str]) -> int:
    """The number of records in JSON files of one array each; a file that isn't one is a ``ValueError``.

    A task holds one whole file as text, so a file must stay well below 1 GB."""
    content = spark.read.format("binaryFile").load(path).select(F.col("path").alias("FILE"), F.col("content").cast("string").alias("TEXT"))
    files = content.select("FILE", F.size(json_objects(F.col("TEXT"))).alias("N"))
    bad = F.when(F.col("N").isNull() | (F.col("N") < 0), F.col("FILE"))
    found = files.agg(F.sum("N").alias("N"), F.count("FILE").alias("FILES"), F.count(bad).alias("BAD"), F.min(bad).alias("FIRST")).first()
    if found["FILES"] < len(content.inputFiles()):
        raise ValueError(f"files without content aren't JSON, in {path}")
    if found["BAD"]:
        raise ValueError(f"{found['BAD']} files aren't one JSON array of objects, such as {found['FIRST']}")
    return found["N"] or 0


def read_json(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None,
              keep_extra: bool = True, multi_line: bool = True, checked: bool = False) -> DataFrame:
    """Read JSON files, failing on malformed input: files of one array of objects each or, without
    ``multi_line``, of one object a line.

    With a declared ``schema`` its columns get exactly those types. With ``keep_extra`` the
    files' own fields that the schema does not name are kept after the declared ones (their
    types are inferred), so unmapped source fields flow through. ``checked`` tells that
    ``count_json_objects`` has already gone through these files.
    """
    if multi_line and not checked:
        count_json_objects(spark, path)
    reader = spark.read.option("multiLine", multi_line).option("mode", "FAILFAST")
    if schema is None:
        return reader.json(path)
    full = schema
    if keep_extra:
        inferred = spark.read.option("multiLine", multi_line).option("mode", "FAILFAST").json(path).schema
        named = set(schema.fieldNames())
        full = T.StructType(list(schema.fields) + [f for f in inferred.fields if f.name not in named])
    return reader.schema(full).json(path)


def parse_json_payloads(payloads: DataFrame, schema: T.StructType | None = None, body_col: str = "BODY") -> DataFrame:
    """One row per object of JSON-array bodies (one body per row), failing on a body that isn't, as a
    whole, an array of objects; a NULL body has none. With a ``schema`` the bodies are parsed in place;
    without one the objects are stored as lines, whose schema the JSON reader infers."""
    body = F.col(body_col)
    objects = F.when(body.isNotNull(), F.coalesce(json_objects(body), F.raise_error(F.lit("a body isn't one JSON array of objects")).cast("array<string>")))
    lines = payloads.select(F.explode(objects).alias("value"))
    if schema is not None:
        return lines.select(F.from_json("value", schema, {"mode": "FAILFAST"}).alias("o")).select("o.*")
    path = new_run_dir(payloads.sparkSession, "parsed_payloads")
    # JSON text holds no bare line breaks inside strings; those between fields must go
    lines.select(F.translate("value", "\r\n", "  ")).write.text(path)
    return payloads.sparkSession.read.option("mode", "FAILFAST").json(path)
