"""A batch-keyed log of landed rows, and the current view of the keys it holds.

Each micro-batch is written once to ``<root>/batch_id=<n>/attempt=<stamp>``; a replayed
batch finds the committed attempt and writes nothing, and readers skip attempts that
never committed. The current row of each key is the one with
the latest ordering column over all committed batches; an older row arriving after a
newer one therefore never wins. Writes cost the size of the batch; reads merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmart.sources.snapshots import committed_batches, read_committed, write_once


class DeliveryLog:
    """``partition_expr``, when given, is a text column computed from each row by which
    every batch is partitioned (stored as ``PART``, prefixed so its values stay text), so
    reads limited to some values prune the files."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition_expr=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_expr = partition_expr

    def batch_path(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id:012d}"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Log a batch once; a replay of a committed batch writes nothing. Rows are
        clustered by partition value first (adaptive execution splits a value too large for
        one task), so each value gets few files."""
        out = rows.select(*self.schema.fieldNames())
        if self.partition_expr is None:
            write_once(out, self.batch_path(batch_id))
        else:
            parted = out.withColumn("PART", F.concat(F.lit("p"), self.partition_expr)).hint("rebalance", "PART")
            write_once(parted, self.batch_path(batch_id), ["PART"])

    def committed(self) -> dict[int, str]:
        return {int(k): v for k, v in committed_batches(self.spark, self.root, "batch_id=").items()}

    def batch_ids(self) -> list[int]:
        """Ids of the committed batches."""
        return sorted(self.committed())

    def has_batches_before(self, batch_id: int) -> bool:
        return any(b < batch_id for b in self.batch_ids())

    def base_path(self, upto_batch: int) -> str:
        return f"{self.root}/_base/upto={upto_batch:012d}"

    def write_base(self, rows: DataFrame, upto_batch: int) -> None:
        """Store a compacted copy of everything logged up to ``upto_batch``; later reads start
        from it instead of the batches it covers (which are kept, not deleted)."""
        out = rows.select(*self.schema.fieldNames())
        if self.partition_expr is None:
            write_once(out, self.base_path(upto_batch))
        else:
            write_once(out.withColumn("PART", F.concat(F.lit("p"), self.partition_expr)),
                       self.base_path(upto_batch), ["PART"])

    def read(self, before_batch: int | None = None, parts: list | None = None) -> DataFrame:
        """All logged rows, optionally only of batches before ``before_batch`` and of the
        partition values ``parts`` (None values included when listed). Reads start from the
        newest compacted base that the range covers."""
        bases = {int(k): v for k, v in committed_batches(self.spark, f"{self.root}/_base", "upto=").items()}
        usable = [u for u in bases if before_batch is None or u < before_batch]
        upto = max(usable) if usable else -1
        paths = [p for b, p in sorted(self.committed().items())
                 if b > upto and (before_batch is None or b < before_batch)]
        parts_df = []
        if upto >= 0:
            parts_df.append(read_committed(self.spark, f"{self.root}/_base", [bases[upto]]))
        if paths:
            parts_df.append(read_committed(self.spark, self.root, paths))
        if not parts_df:
            return self.spark.createDataFrame([], self.schema)
        cols = [*self.schema.fieldNames()] + (["PART"] if self.partition_expr is not None else [])
        df = parts_df[0].select(*cols)
        for extra in parts_df[1:]:
            df = df.unionByName(extra.select(*cols))
        if parts is not None and self.partition_expr is not None:
            part = F.col("PART")
            known = [f"p{p}" for p in parts if p is not None]
            cond = part.isin(*known) if known else F.lit(False)
            if any(p is None for p in parts):
                cond = cond | part.isNull()
            df = df.filter(cond)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])


def stream_source(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """A streaming read of the Parquet files landing in the folder ``path``: of files, and
    folders of part files, whose names match ``file_pattern`` (all files when it is None)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path.rstrip('/')}/{file_pattern}" if file_pattern else path)


def run_to_completion(stream: DataFrame, handler, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
