"""Materialise a small derived table once when a plan needs it more than once.

A self-join of a derived table (the yearly temperatures, the current energy
documents) would otherwise recompute it from the raw feeds for each side:
for temperatures that is a second full scan and parse of every raw line.
``checkpoint()`` writes the table to the shared checkpoint folder and cuts the
lineage, so both sides read the small result and a lost executor does not
force the raw scan to be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from climetric.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder (set from the session's settings when unset)."""
    spark = df.sparkSession
    try:
        context = spark.sparkContext
    except Exception:  # a Spark Connect session checkpoints on the server
        context = None
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(f"{checkpoint_root(spark)}/lineage")
    return df.checkpoint(eager=True)
