"""Parse and format CSV records with any number of cells, where quotes are escaped by doubling.

Parsing follows Python's ``csv`` module. A quote opens a quoted cell only at the start of that cell
and is a literal character anywhere else, so the inch mark in ``5" disk`` needs no closing quote.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.parsing import matches_fully

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_CELL_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'
_STRICT_CELL_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"|[^",][^,]*+)?+'


def join_cells(cells: Column, stray_quotes: bool = False) -> Column:
    """Join an array of cells into a CSV record with minimal quoting. Nulls become empty cells.

    With ``stray_quotes``, a quote character triggers quoting only at the start of a cell.
    """
    needs_quotes_pattern = r'\A"|[,\r\n]' if stray_quotes else r'[,"\r\n]'

    def quote_if_needed(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(cell.rlike(needs_quotes_pattern), quoted).otherwise(cell)

    return F.array_join(F.transform(cells, quote_if_needed), ",", "")


def split_cells(record: Column) -> Column:
    """The cells of a record, without their quotes. Text after a closing quote joins its cell."""

    def unquote(cell: Column) -> Column:
        quoted_text, trailing_text = (
            F.regexp_extract(cell, f'(?s)"({_QUOTED_TEXT_PATTERN})"(.*)', n)
            for n in (1, 2)
        )
        unescaped = F.concat(
            F.replace(quoted_text, F.lit('""'), F.lit('"')), trailing_text
        )
        return F.when(cell.startswith('"'), unescaped).otherwise(cell)

    raw_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_CELL_PATTERN}),"), 1
    )
    unquoted_cells = F.when(record.contains('"'), F.transform(raw_cells, unquote))
    return unquoted_cells.otherwise(F.split(record, ","))


def parse_record(record: str | None) -> list[str]:
    """Split a single record, such as a header, like ``split_cells`` but in plain Python."""
    matches = (
        re.findall(f'(?:"({_QUOTED_TEXT_PATTERN})")?([^,]*),', f"{record},")
        if record
        else []
    )
    return [
        quoted_text.replace('""', '"') + trailing_text
        for quoted_text, trailing_text in matches
    ]


def is_well_formed(record: Column) -> Column:
    """Return whether every quoted cell is closed and has no text after its closing quote."""
    return ~record.contains('"') | matches_fully(
        record, f"{_STRICT_CELL_PATTERN}(?:,{_STRICT_CELL_PATTERN})*+"
    )


def ends_inside_quotes(line: Column, starts_inside: bool = False) -> Column:
    """Return whether a line ends inside a quoted cell, given whether it starts inside one."""
    unclosed_pattern = f'(?:{_CELL_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}'
    if starts_inside:
        return ~line.contains('"') | matches_fully(
            line, f'{_QUOTED_TEXT_PATTERN}(?:"[^,]*+,{unclosed_pattern})?'
        )
    return line.contains('"') & matches_fully(line, unclosed_pattern)


def looks_like_record_start(line: Column, num_cells: int) -> Column:
    """Return whether a line looks like a record of ``num_cells`` cells, or the first line of one.

    This heuristic uses only the line itself. It assumes that a quote at the end of an unquoted
    cell closes a multiline cell opened on an earlier line.
    """
    cell_pattern = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")[^,\r]*+(?<!"))'
    record_pattern = rf"(?:{cell_pattern},){{{num_cells - 1}}}+{cell_pattern}\r?"
    first_line_pattern = (
        rf'(?!"(?:,|\r?\z))(?:{cell_pattern},)*+"{_QUOTED_TEXT_PATTERN}'
    )
    has_enough_cells = (F.substring_index(line, ",", num_cells - 1) != line) & (
        line != "\r"
    )
    return F.when(
        line.contains('"'),
        matches_fully(line, f"{record_pattern}|{first_line_pattern}"),
    ).otherwise(has_enough_cells)
