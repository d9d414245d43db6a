"""Match journal lines to ledger postings by voucher, within an arrival time tolerance."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from landfall.functions.frames import union_all
from landfall.functions.times import from_micros, timedelta_to_micros, to_epoch_micros
from landfall.operators.proximity import count_nearby
from landfall.storage.table import CuratedTable, Load
from landfall.streaming.sink import stream_to_table

DELIVERY_TOLERANCE = timedelta(hours=1)

_POSTINGS = "postings"
# Arrival times are stored as integers: Spark cannot skip row groups by ``timestamp_ntz``.
_LANDED_MICROS = "landed_micros"
_LINE_KEY = ["rec_id", "rec_version", _LANDED_MICROS, "voucher"]


def match_vouchers(
    lines: DataFrame,
    postings: DataFrame,
    table: CuratedTable,
    checkpoint: str,
    tolerance: timedelta = DELIVERY_TOLERANCE,
) -> None:
    """Maintain a count of matching postings per delivered line; read with ``read_voucher_matches``.

    Spark's stream-stream join would emit every pair within a voucher and would hold back unmatched
    lines at the end of the stream. Here a line is written immediately and recounted whenever a
    batch arrives within ``tolerance`` of it, so either stream may run ahead of the other.
    """
    landed_micros = col(_LANDED_MICROS)
    tolerance_micros = timedelta_to_micros(tolerance)

    def match_batch(load: Load, batch_df: DataFrame) -> None:
        start, end = (
            batch_df.agg(F.min(landed_micros), F.max(landed_micros)).fillna(0).first()
        )
        is_line = col("is_line").isNotNull()
        load.append(
            batch_df.filter(~is_line).select("rec_id", _LANDED_MICROS, "voucher"),
            _POSTINGS,
        )
        candidates = load.read(_POSTINGS).filter(
            landed_micros.between(
                start - 2 * tolerance_micros, end + 2 * tolerance_micros
            )
        )

        is_affected = landed_micros.between(
            start - tolerance_micros, end + tolerance_micros
        )
        files = load.files_with(lambda existing_df: existing_df.filter(is_affected))
        to_count = [batch_df.filter(is_line)]
        unaffected = []
        if files:
            to_count.append(load.read(paths=files).filter(is_affected))
            unaffected.append(load.read(paths=files).filter(~is_affected))
        probes = union_all(df.select(_LINE_KEY) for df in to_count).distinct()
        counts_df = count_nearby(
            probes, candidates, "voucher", _LANDED_MICROS, "rec_id", tolerance
        )
        load.rewrite(files, union_all([counts_df, *unaffected]))

    common_columns = [
        "rec_id",
        to_epoch_micros(col("landed_at")).alias(_LANDED_MICROS),
        "voucher",
    ]
    tagged_lines = lines.select(
        *common_columns, "rec_version", lit(True).alias("is_line")
    )
    combined_df = union_all([tagged_lines, postings.select(*common_columns)])
    stream_to_table(
        combined_df.filter(col("voucher").isNotNull()), table, checkpoint, match_batch
    )


def read_voucher_matches(table: CuratedTable) -> DataFrame:
    """Return one row per delivered line, with its posting count and earliest posting arrival."""
    return table.read().select(
        "rec_id",
        "rec_version",
        from_micros(col(_LANDED_MICROS)).alias("landed_at"),
        "voucher",
        col("n_nearby").alias("n_postings"),
        from_micros(col("first_nearby")).alias("first_posting_at"),
    )
