"""Table schemas, readers and sinks."""

from giftgrid.sources.schemas import (
    ASSIGNMENTS,
    DONATIONS,
    DONORS,
    LANDING_LINES,
    MEDALS,
    TABLE_SCHEMAS,
)
from giftgrid.sources.tables import RawTables, load_raw_tables, read_table

__all__ = [
    "ASSIGNMENTS",
    "DONATIONS",
    "DONORS",
    "LANDING_LINES",
    "MEDALS",
    "TABLE_SCHEMAS",
    "RawTables",
    "load_raw_tables",
    "read_table",
]
