"""Sources and sinks: input tables, the landing layout, schema evolution and
the raw, fact and mart tables."""

from farebox.sources.tables import (
    FLEETS,
    GREEN,
    YELLOW,
    new_workspace,
    read_landing_files,
    read_table,
    read_trips,
    read_zones,
    shared_dir,
)

__all__ = [
    "FLEETS",
    "GREEN",
    "YELLOW",
    "new_workspace",
    "read_landing_files",
    "read_table",
    "read_trips",
    "read_zones",
    "shared_dir",
]
