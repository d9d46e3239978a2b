"""Latest value per key, as a table and as a merge of successive runs.

"Latest" is the greatest order key, (timestamp, partition, offset) for messages, so the answer
does not depend on how rows are cut into runs or micro-batches. ``max_by`` is aggregated partially
on the map side, so a hot key is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamenrich.schemas import RESPONSE_FIELDS

MESSAGE_ORDER = ["timestamp", "partition", "offset"]
LATEST_COLUMNS = ["value", "topic", "partition", "offset", "timestamp", *RESPONSE_FIELDS]


def latest_per_key(rows: DataFrame, key: str = "value", order: list[str] | None = None,
                   columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row that comes last in ``order``."""
    order = order or MESSAGE_ORDER
    columns = columns or LATEST_COLUMNS
    rest = [c for c in columns if c != key]
    win = F.max_by(F.struct(*rest), F.struct(*order))
    return rows.groupBy(key).agg(win.alias("_w")).select(key, *[F.col("_w")[c].alias(c) for c in rest])


def merge_latest(table: DataFrame | None, rows: DataFrame, key: str = "value",
                 order: list[str] | None = None, columns: list[str] | None = None) -> DataFrame:
    """Upsert ``rows`` into a latest-per-key ``table``: a key's row is replaced only by a later one.

    Merging the same rows again changes nothing.
    """
    columns = columns or LATEST_COLUMNS
    incoming = rows.select(*columns)
    merged = incoming if table is None else table.select(*columns).unionByName(incoming)
    return latest_per_key(merged, key, order, columns)
