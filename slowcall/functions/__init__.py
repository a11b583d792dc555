"""Column expressions for records: parsing lines, formatting results, rendering outcomes."""

from slowcall.functions.records import (
    format_result,
    normalize_key,
    parse_record_line,
    render_outcome,
    source_kind,
)

__all__ = ["format_result", "normalize_key", "parse_record_line", "render_outcome", "source_kind"]
