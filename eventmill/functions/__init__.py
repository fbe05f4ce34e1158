"""Column-level building blocks: strict integer parsing, link tokens, local calendar fields, JSON lines."""

from eventmill.functions.parsing import (
    leading_digits_id,
    link_token,
    link_token_status,
    strict_long,
)
from eventmill.functions.json_lines import event_attrs, event_json_line

__all__ = [
    "strict_long",
    "link_token",
    "link_token_status",
    "leading_digits_id",
    "event_attrs",
    "event_json_line",
]
