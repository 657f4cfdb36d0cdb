"""Order-dependent statistics along series that may be arbitrarily long.

A window ``partitionBy(run_id, key).orderBy(step, ...)`` sorts a whole
series in one task; when one run holds a third of the metric log, that task
is the job.  The helpers here keep every sort bounded and every answer exact:

1. ``positions`` numbers each row within its series.  The rows are range
   partitioned on (series, order) first, so a long series spans many
   partitions; the partition id is then a bucket that grows along the order,
   and per-bucket counts give each bucket's first position.  The bucketed
   rows are written once as a reliable checkpoint, so every reader sees the
   same buckets.
2. ``chunked`` cuts every series into chunks of ``CHUNK_ROWS`` positions and
   copies the last ``halo`` rows of each chunk into the next one, so a
   trailing window of up to ``halo + 1`` rows is exact inside each chunk.
3. ``running`` computes a running minimum, maximum or sum as the fold of the
   chunks before (a prefix over the small per-chunk table) and a window
   inside the chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackfold.functions.ranking import join_on, ordered_positions

# Rows per chunk: large enough that halos are negligible, small enough that
# one chunk sorts comfortably inside a task.
CHUNK_ROWS = 1_000_000

POS = "_pos"
CHUNK = "_chunk"
HALO = "_halo"


def positions(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], partitions: int | None = None) -> DataFrame:
    """Add ``_pos``: the 1-based position of each row in its group under ``order``.

    ``partitions`` range buckets (default: the shuffle width) split the rows.

    Rows must be distinct under (group, order), or ties get an arbitrary but
    consistent order inside one range bucket.
    """
    from trackfold.plans.storage import reliable_checkpoint

    g = list(group)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample, so two evaluations of the exchange could
    # bucket rows differently; the bucketed rows are materialised once (which
    # also cuts the lineage) and both the counts and the row numbers read them.
    ranged = reliable_checkpoint(df.repartitionByRange(n, *g, *order).withColumn("_rb", F.spark_partition_id()))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return ordered_positions(ranged, g, order_cols, F.col("_rb"), name=POS).drop("_rb")


def chunked(df: DataFrame, group: Sequence[str], halo: int, chunk_rows: int | None = None) -> DataFrame:
    """Add ``_chunk`` and ``_halo``; rows ending a chunk reappear in the next chunk with ``_halo`` true."""
    chunk_rows = chunk_rows or CHUNK_ROWS
    if halo >= chunk_rows:
        raise ValueError("halo must be shorter than a chunk")
    p = F.col(POS) - 1
    own = df.withColumn(CHUNK, F.floor(p / chunk_rows)).withColumn(HALO, F.lit(False))
    if halo <= 0:
        return own
    copies = (
        df.filter(F.pmod(p, F.lit(chunk_rows)) >= chunk_rows - halo)
        .withColumn(CHUNK, F.floor(p / chunk_rows) + 1)
        .withColumn(HALO, F.lit(True))
    )
    return own.unionByName(copies)


def chunk_window(group: Sequence[str]) -> Window:
    """Window along positions inside one chunk of one series."""
    return Window.partitionBy(*group, CHUNK).orderBy(POS)


def number(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], halo: int = 0) -> DataFrame:
    """Add ``_pos``, ``_chunk`` and ``_halo`` to the rows of every series."""
    return chunked(positions(df, group, order), group, halo)


def _combine(how: str, before: Column, within: Column) -> Column:
    if how == "min":
        return F.least(before, within)
    if how == "max":
        return F.greatest(before, within)
    if how == "sum":
        return F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0))
    raise ValueError(how)


def _agg(how: str, c: Column) -> Column:
    return {"min": F.min, "max": F.max, "sum": F.sum}[how](c)


def running(
    df: DataFrame,
    group: Sequence[str],
    specs: Sequence[tuple[str, str, Column]],
    inclusive: bool = True,
) -> DataFrame:
    """Add one column per ``(name, how, value)``: the running ``how`` (min, max or sum) of ``value``.

    ``df`` needs ``_pos`` and ``_chunk`` and no halo rows.  With
    ``inclusive`` false the current row is left out (the fold over strictly
    earlier rows).  Nulls are skipped; a prefix with no value is null (0 for
    sums).  Values may be structs, compared field by field.
    """
    g = list(group)
    frame = chunk_window(g).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    d = df
    for i, (_, _, value) in enumerate(specs):
        d = d.withColumn(f"_v{i}", value)
    per_chunk = d.groupBy(*g, CHUNK).agg(*[_agg(how, F.col(f"_v{i}")).alias(f"_c{i}") for i, (_, how, _) in enumerate(specs)])
    earlier = Window.partitionBy(*g).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    before = per_chunk.select(
        *g, CHUNK, *[_agg(how, F.col(f"_c{i}")).over(earlier).alias(f"_b{i}") for i, (_, how, _) in enumerate(specs)]
    )
    for i, (_, how, _) in enumerate(specs):
        d = d.withColumn(f"_w{i}", _agg(how, F.col(f"_v{i}")).over(frame))
    d = join_on(d, before, [*g, CHUNK])
    for i, (name, how, _) in enumerate(specs):
        d = d.withColumn(name, _combine(how, F.col(f"_b{i}"), F.col(f"_w{i}"))).drop(f"_v{i}", f"_w{i}", f"_b{i}")
    return d
