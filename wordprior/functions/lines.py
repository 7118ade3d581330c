"""Parsing and formatting of corpus lines, ``id:label,body``.

The id ends at the first colon and the label at the first comma. There is no quoting: a label may
contain colons, a body may contain colons and commas, and any of the three fields may be empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    length,
    lit,
    rtrim,
    substr,
    substring_index,
    when,
)


def _line_header(line: Column) -> Column:
    return substring_index(line, ",", 1)


def is_well_formed(line: Column) -> Column:
    """Return whether the line contains a comma and a colon before its first comma."""
    return line.contains(",") & _line_header(line).contains(":")


def defect(line: Column) -> Column:
    """Return why a line is malformed (``blank``, ``no_comma``, ``no_colon``), or null if valid."""
    return (
        when(is_well_formed(line), lit(None))
        .when(rtrim(line) == "", "blank")
        .when(~line.contains(","), "no_comma")
        .otherwise("no_colon")
    )


def parse_fields(line: Column) -> dict[str, Column]:
    """Parse a well-formed line into ``doc_id``, ``label`` and ``text`` columns."""
    header = _line_header(line)
    return {
        "doc_id": substring_index(header, ":", 1),
        "label": substr(header, instr(header, ":") + 1),
        "text": substr(line, length(header) + 2),
    }


def is_serializable_label(label: Column) -> Column:
    """Return whether the label can be serialised, meaning it contains no comma, CR or LF."""
    return ~label.rlike("[,\r\n]")


def format_line(doc_id: Column, label: Column, text: Column) -> Column:
    """Format a document as a corpus line. This is the inverse of :func:`parse_fields`."""
    return concat(doc_id.cast("string"), lit(":"), label, lit(","), text)
