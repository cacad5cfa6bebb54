"""Parse CSV lines into records without letting a malformed line corrupt the others.

A well-formed line with as many fields as its header is always a record, regardless of the surrounding lines, so any
task can read any file split. The remaining irregular lines, normally few, are processed in file order. Lines that
together form one valid record, because a quoted value contains a line break, are merged. Every other line becomes its
own record.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_extract_all,
    regexp_instr,
    replace,
    rtrim,
    struct,
    substr,
    when,
)

from ovenbird.operators.joins import skew_safe_join
from ovenbird.operators.walks import walk_partitions

# Inside a quoted field, quotes are escaped by doubling (RFC 4180). Commas are placeholders for the actual separator.
_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_WELL_FORMED_FIELD = f',(?:"{_QUOTED_CONTENT}"|[^,"]*+)'
_ANY_FIELD = f',("{_QUOTED_CONTENT}"(?![^,])|[^,]*+)'


def _with_separator(pattern: str, separator: Column) -> Column:
    return replace(lit(pattern), lit(","), concat(lit("\\"), separator))


def _normalize_line(line: Column, separator: Column) -> Column:
    """Strip trailing carriage returns and prepend the separator, so that every field is preceded by one."""
    return concat(separator, rtrim(line, lit("\r")))


def split_raw_fields(record: Column, separator: Column) -> Column:
    """Split a record into any number of fields, keeping their quotes. An unclosed quote is treated as literal text."""
    return regexp_extract_all(
        _normalize_line(record, separator), _with_separator(_ANY_FIELD, separator)
    )


def unquote_field(raw_field: Column) -> Column:
    """Unquote and unescape a raw field. An empty field becomes null unless it is quoted."""
    unquoted = replace(
        substr(raw_field, lit(2), length(raw_field) - 2), lit('""'), lit('"')
    )
    return when(raw_field.like('"%"'), unquoted).when(raw_field != "", raw_field)


def is_well_formed(line: Column, separator: Column) -> Column:
    """Check whether every quote in the line opens a field, closes a field or is escaped."""
    pattern = _with_separator(rf"^(?:{_WELL_FORMED_FIELD})*+\z", separator)
    # Unlike ``rlike``, ``regexp_instr`` does not recompile a non-literal pattern for every row.
    return ~line.contains('"') | (
        regexp_instr(_normalize_line(line, separator), pattern) > 0
    )


def has_unbalanced_quote(line: Column) -> Column:
    """Check whether the line has an odd number of quotes, as the first and last lines of a multiline record do."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces and carriage returns."""
    return ltrim(line, lit(" \r")) == ""


def join_irregular_lines(lines: DataFrame) -> DataFrame:
    """Reassemble irregular lines into (``file``, ``record``) rows, dropping each file's ``header`` and blank lines.

    The input must include ``separator``, the header's field count ``width``, and the sort keys ``block`` and
    ``number``. A multiline record starts and ends on lines with unbalanced quotes. Only the range between a file's
    first and last such line is processed sequentially in one task, so a file whose lines all have too many fields
    is still processed in parallel.
    """
    position = struct("block", "number")
    unbalanced_position = when(has_unbalanced_quote(col("line")), position)
    bounds_df = lines.groupBy("file").agg(
        F.min(when(col("line") == col("header"), position)).alias("header_at"),
        F.min(unbalanced_position).alias("first_opening"),
        F.max(unbalanced_position).alias("last_closing"),
    )
    body_df = skew_safe_join(lines, bounds_df, "file").filter(
        ~position.eqNullSafe(col("header_at"))
    )
    is_mergeable = position.between(
        col("first_opening"), col("last_closing")
    ).eqNullSafe(True)
    sorted_df = (
        body_df.filter(is_mergeable)
        .repartition("file")
        .sortWithinPartitions("file", "block", "number")
    )
    candidates_df = sorted_df.select("file", "separator", "width", "line")
    merged_df = walk_partitions(
        candidates_df, _iter_records, "file string, record string"
    )
    return merged_df.union(body_df.filter(~is_mergeable).select("file", "line")).filter(
        ~is_blank(col("record"))
    )


def _iter_records(lines: Iterator[tuple]) -> Iterator[tuple]:
    for (file, separator, width), rows in groupby(lines, itemgetter(0, 1, 2)):
        for record in _merge_multiline_records(
            (row[-1] for row in rows), separator, width
        ):
            yield file, record


def _merge_multiline_records(
    lines: Iterable[str], separator: str, width: int
) -> Iterator[str]:
    field, unclosed_field = (
        pattern.replace(",", re.escape(separator))
        for pattern in (_WELL_FORMED_FIELD, f',"{_QUOTED_CONTENT}')
    )
    is_record = re.compile(rf"(?:{field}){{{width}}}\r?").fullmatch
    has_unclosed_field = re.compile(
        f"(?:{field}){{0,{width - 1}}}{unclosed_field}"
    ).fullmatch
    buffer = []
    for line in lines:
        if buffer and re.fullmatch(_QUOTED_CONTENT, line):
            buffer.append(line)
            continue
        candidate = "\n".join([*buffer, line])
        if is_record(separator + candidate):
            yield candidate
            buffer = []
            continue
        if not has_unclosed_field(separator + candidate):
            yield from buffer
            buffer = []
        if buffer or has_unclosed_field(separator + line):
            buffer.append(line)
        else:
            yield line
    yield from buffer
