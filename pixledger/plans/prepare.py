"""Preparing sample landing batches from labelled pixel grids.

* ``seeded_sample``: batch i of n draws min(n, rows) distinct rows without replacement. The draw
  ranks every row by the SHA-256 of ``<seed + i - 1>:<key>`` and keeps the lowest ranks, so the
  same arguments always give the same rows, on any number of executors.
* ``batch_export``: pixel rows become ``img_%06d.png`` files (8-bit gray PNG) and an ordered
  manifest, ready for ingestion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixledger.functions.png import png_from_pixels
from pixledger.operators.ordinal import number_within

# Pixel keys are numbered in chunks of this many key values.
KEY_CHUNK = 1_000_000

EXPORT_COLUMNS = ["batch_id", "row_number", "filename", "label", "width", "height", "content"]


def batch_name(prefix: str, index) -> F.Column:
    """``<prefix>_<index as at least three digits>``."""
    return F.format_string("%s_%03d", F.lit(prefix), index)


def seeded_sample(
    pixels: DataFrame, n_batches: int = 3, sample_size: int = 30, seed: int = 42, prefix: str = "batch", shared_seed: bool = False
) -> DataFrame:
    """(batch_id, key, label): for each sample batch, its seeded draw of ``sample_size`` rows.

    With ``shared_seed`` every batch holds the draw of ``seed`` itself, so all hold the same rows.
    """
    batches = F.explode(F.sequence(F.lit(1), F.lit(int(n_batches))))
    rows = pixels.select("key", "label").withColumn("_i", F.lit(1) if shared_seed else batches)
    digest = F.sha2(F.concat_ws(":", (F.lit(int(seed)) + F.col("_i") - 1).cast("string"), F.col("key").cast("string")), 256)
    # SHA-256 digits are uniform, so the first four split every draw into 65536 even cells.
    rows = rows.withColumn("_draw", digest).withColumn("_cell", F.substring("_draw", 1, 4))
    sizes = rows.groupBy("_i", "_cell").agg(F.count("*").alias("_size"))
    lower = Window.partitionBy("_i").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    # Only rows of the lowest cells are moved: the sample and what else lies in its last cell.
    lowest = sizes.select("_i", "_cell", F.coalesce(F.sum("_size").over(lower), F.lit(0)).alias("_before")).where(F.col("_before") < int(sample_size))
    place = F.row_number().over(Window.partitionBy("_i", "_cell").orderBy("_draw"))
    drawn = rows.join(lowest, ["_i", "_cell"]).withColumn("_place", F.col("_before") + place).where(F.col("_place") <= int(sample_size))
    if shared_seed:
        drawn = drawn.withColumn("_i", batches)
    return drawn.select(batch_name(prefix, F.col("_i")).alias("batch_id"), "key", "label")


def export_rows(rows: DataFrame, batch_id: F.Column | None = None) -> DataFrame:
    """Pixel rows (with ``batch_id`` unless one is given) as landing rows, numbered by key per batch."""
    if batch_id is not None:
        rows = rows.withColumn("batch_id", batch_id)
    numbered = number_within(rows, ["batch_id"], "key", "row_number", chunk=F.floor(F.col("key") / F.lit(KEY_CHUNK)))
    return numbered.select(
        "batch_id",
        "row_number",
        F.format_string("img_%06d.png", F.col("row_number")).alias("filename"),
        F.col("label").cast("string").alias("label"),
        "width",
        "height",
        png_from_pixels(F.col("width"), F.col("height"), F.col("pixels")).alias("content"),
        "key",
    )
