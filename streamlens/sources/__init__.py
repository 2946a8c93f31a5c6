"""Readers: stored tables (batch or file stream), sockets, rate and topics."""

from streamlens.sources.tables import (
    TABLE_SCHEMAS,
    read_table,
    stream_table,
    table_path,
)
