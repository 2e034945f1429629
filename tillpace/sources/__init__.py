"""Sources and sinks: explicit-schema scans, validated ingestion and durable outputs."""

from tillpace.sources.pos import PosTables, read_pos_tables, read_table

__all__ = ["PosTables", "read_pos_tables", "read_table"]
