"""The event table in several storage formats, each of which reads back exactly as it was."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.sources.store import TableStore
from cadence.sources.tables import DECLARED_LENGTHS

FORMATS = ("parquet", "orc", "json", "csv")

#: Text formats write instants in UTC, to the microsecond.
_INSTANTS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

#: Stands for NULL in CSV, where any text may stand for itself: longer than every text that the table admits.
NULL_MARK = "NULL".ljust(max(DECLARED_LENGTHS.values()) + 1, "-")

#: CSV doubles quotes inside quotes, so that backslashes mean nothing, and keeps blanks and line breaks.
#: Files with line breaks inside values cannot be split, so they are kept small.
#: Text is compressed: plain, it would take several times the space of the other formats.
OPTIONS = {
    "parquet": {"compression": "zstd"},
    "orc": {"compression": "zstd"},
    "json": {**_INSTANTS, "compression": "gzip", "maxRecordsPerFile": "1000000"},
    "csv": {
        **_INSTANTS,
        "compression": "gzip",
        "escape": '"',
        "nullValue": NULL_MARK,
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxRecordsPerFile": "1000000",
    },
}


def export_event_table(events: DataFrame, store: TableStore, formats: Sequence[str] = FORMATS) -> DataFrame:
    """Writes one table per format, each replacing what it held, and returns all of them read back.

    The column storage_format names the format a row was read from.
    """
    copies = []
    for name in formats:
        copy = store.replace(events, f"events_{name}", format=name, options=OPTIONS.get(name))
        copies.append(copy.select(F.lit(name).alias("storage_format"), *events.columns))
    return reduce(DataFrame.unionByName, copies)
