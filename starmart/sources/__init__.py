"""Readers for the raw marketplace extracts."""

from starmart.sources.raw import (
    SOURCES,
    STAR_SOURCES,
    Source,
    normalize_missing,
    read_source,
    seven_source_scan,
    source_exists,
    source_path,
    source_scan,
)

__all__ = [
    "SOURCES",
    "STAR_SOURCES",
    "Source",
    "normalize_missing",
    "read_source",
    "seven_source_scan",
    "source_exists",
    "source_path",
    "source_scan",
]
