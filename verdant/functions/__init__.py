"""Column expressions shared by the jobs; all are built-in Spark functions."""

from verdant.functions.casefold import equals_ignore_case, ignore_case_pattern
from verdant.functions.floats import float_text, text_or_null
from verdant.functions.render import labelled, tuple_line
from verdant.functions.utf8 import (is_valid_utf8, payload_bytes, payload_text,
                                    replacement_count)

__all__ = [
    "equals_ignore_case", "float_text", "ignore_case_pattern",
    "is_valid_utf8", "labelled", "payload_bytes", "payload_text",
    "replacement_count", "text_or_null", "tuple_line",
    
]
