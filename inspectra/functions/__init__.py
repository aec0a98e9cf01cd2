"""Column expressions: every function returns a ``Column`` evaluated in the JVM."""
from .codes import code_number, codes_lenient, codes_strict
from .dates import DATE_FORMATS, iso_date, mixed_date
from .geo import haversine_miles
from .inspection import (feed_rank, inspection_type, is_header_permit, row_order,
                         to_id, to_number, valid_permit)
from .scales import diverging_scale, published, score_band
from .text import BLANK_TOKENS, blank_to_empty, clean_text, collapse_ws, establishment_type, trim_ws, zip5

__all__ = [
     "code_number", "codes_lenient", "codes_strict",
    "DATE_FORMATS", "iso_date", "mixed_date", "haversine_miles", "feed_rank", "inspection_type",
    "is_header_permit", "row_order", "to_id", "to_number", "valid_permit", "diverging_scale",
    "published", "score_band", "BLANK_TOKENS", "blank_to_empty", "clean_text", "collapse_ws",
    "establishment_type", "trim_ws", "zip5",
]
