"""Session-level helpers: lineage cuts, size-checked broadcasts and a local builder.

Everything here is plain Spark configuration; no data passes through the driver
except the row counts used to decide whether a side is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows and estimated bytes above which a lookup table is joined by shuffle instead of broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 256 << 20

_KEPT: ContextVar[list[DataFrame] | None] = ContextVar("kept", default=None)


def local_session(app_name: str = "conceptlens", cores: int = 8, memory: str = "16g") -> SparkSession:
    """A single-machine session with the settings this library is tuned for.

    On a cluster, build the session with the cluster's own settings instead; the
    library only relies on AQE being on.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder named by the session, or None when none is set.

    ``spark.checkpoint.dir`` is read from the session configuration; the library
    never invents a folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and return a frame whose lineage starts at the stored copy.

    With a checkpoint folder the rows are written there (they survive lost
    executors), as compressed Parquet of which later steps read only the columns
    they need; without one they are persisted, which keeps the lineage for
    recomputation.
    """
    folder = checkpoint_dir(df.sparkSession)
    if folder is not None:
        path = f"{folder}/table-{uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    out = df.persist()
    out.count()
    return out


def keep(df: DataFrame) -> DataFrame:
    """Cache ``df`` until the enclosing ``caches_released`` block ends, or for the session without one."""
    df = df.persist()
    kept = _KEPT.get()
    if kept is not None:
        kept.append(df)
    return df


@contextmanager
def caches_released() -> Iterator[None]:
    """Release at the end of the block what the library cached inside it.

    For jobs that repeat in one session, such as the batches of a stream. The block has to contain
    the write; a frame used later is computed again.
    """
    token = _KEPT.set([])
    try:
        yield
    finally:
        for df in _KEPT.get():
            df.unpersist()
        _KEPT.reset(token)


def release_caches() -> None:
    """Release what the library has cached since the last call.

    For work in steps that each end with a write: called when a step begins, it frees what the one before held.
    """
    for df in _KEPT.get() or []:
        df.unpersist()
    _KEPT.set([])


def estimated_bytes(value: Column, kind: T.DataType) -> Column:
    """About how much room a value takes in memory."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        size = F.octet_length(value) + F.lit(16)
    elif isinstance(kind, T.ArrayType):
        if isinstance(kind.elementType, (T.StringType, T.BinaryType, T.ArrayType, T.StructType)):
            size = F.aggregate(value, F.lit(16).cast("long"), lambda total, x: total + estimated_bytes(x, kind.elementType))
        else:
            size = F.size(value) * F.lit(8) + F.lit(16)
    elif isinstance(kind, T.StructType):
        size = sum((estimated_bytes(value[f.name], f.dataType) for f in kind.fields), F.lit(8))
    else:
        size = F.lit(8)
    return F.coalesce(size, F.lit(8)).cast("long")


def is_small(df: DataFrame, max_rows: int, max_bytes: int) -> bool:
    """Whether a frame has no more than these rows and estimated bytes."""
    size = sum((estimated_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields), F.lit(0))
    n, held = df.select(size.alias("size")).limit(max_rows + 1).agg(F.count("*"), F.sum("size")).first()
    return n <= max_rows and (held or 0) <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when it is small enough, by rows and by estimated bytes.

    The frame is cached first, so the rows measured are the rows joined and
    the side is computed once. Beyond the bounds the frame is returned unmarked
    and the join falls back to a shuffle, where AQE may still choose a
    broadcast from runtime statistics.
    """
    df = keep(df)
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df
