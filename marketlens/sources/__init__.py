"""Raw marketplace tables: declared schemas, loaders and landing jobs."""

from marketlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from marketlens.sources.tables import Sources, read_raw

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "Sources", "read_raw"]
