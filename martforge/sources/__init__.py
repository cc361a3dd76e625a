"""Reading declared sources, publishing results and the control-table loader."""

from martforge.sources.catalog import Workspace
from martforge.sources.publish import append_rows, publish_table, publish_view
from martforge.sources.raw import SOURCES, RawTables, SourceSpec, read_source

__all__ = [
    "SOURCES",
    "RawTables",
    "SourceSpec",
    "Workspace",
    "append_rows",
    "publish_table",
    "publish_view",
    "read_source",
]
