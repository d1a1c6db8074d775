"""Readers with declared schemas for the raw inputs."""

from bizlens.sources.tables import (
    EMPLOYEES_SCHEMA,
    HOMES_SCHEMA,
    ORDER_LINES_SCHEMA,
    read_csv,
    read_table,
    table_path,
)

__all__ = [
    "EMPLOYEES_SCHEMA",
    "HOMES_SCHEMA",
    "ORDER_LINES_SCHEMA",
    "read_csv",
    "read_table",
    "table_path",
]
