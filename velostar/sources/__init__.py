"""Sources and sinks: raw extracts in, versioned warehouse tables out."""

from velostar.sources.raw import SchemaMismatch, Sources, check_schema, read_source
from velostar.sources.schemas import RAW_SCHEMAS

__all__ = ["RAW_SCHEMAS", "SchemaMismatch", "Sources", "check_schema", "read_source"]
