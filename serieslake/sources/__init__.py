"""Readers for the lake's inputs: landing text, delimited exports and tables."""

from serieslake.sources.landing import (
    file_headers,
    landing_cells,
    split_lines,
)
from serieslake.sources.tables import read_table

__all__ = ["file_headers", "landing_cells", "split_lines", "read_table"]
