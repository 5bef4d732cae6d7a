"""Column expressions: every cleaning and query step is a native Spark
expression, so it runs inside whole-stage code generation."""

from tillstar.functions.text import (
    null_sentinels, null_if_matches, replace_text, repair_email, remap_values, digits_only,
)
from tillstar.functions.dates import (
    DATE_FORMATS, parse_mixed_date, expiry_month_end, assemble_timestamp,
)
from tillstar.functions.keys import canonical_uuid, require, require_max_length, strict_cast
from tillstar.functions.measures import (
    parse_weight_kg, weight_is_readable, weight_class, availability_flag, sales_channel,
    line_amount, share_percentage, format_duration, money,
)

__all__ = [
    "null_sentinels", "null_if_matches", "replace_text", "repair_email", "remap_values",
    "digits_only", "DATE_FORMATS", "parse_mixed_date", "expiry_month_end",
    "assemble_timestamp", "canonical_uuid", "require", "require_max_length", "strict_cast",
    "parse_weight_kg", "weight_is_readable", "weight_class", "availability_flag",
    "sales_channel", "line_amount", "share_percentage", "format_duration", "money",
]
