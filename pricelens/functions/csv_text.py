"""Column expressions for parsing and formatting CSV files whose schemas vary from file to file.

Spark's CSV source and sink require one schema for all files, and the source does not expose record numbers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# A quote is special only at the start of a field. Possessive quantifiers keep the regex
# engine from recursing, regardless of field length.
_QUOTED_BODY = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_BODY}"?+)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"


def split_records(file_text: Column) -> Column:
    """Split file contents into raw CSV records, skipping the byte order mark and blank lines."""
    return regexp_extract_all(
        regexp_replace(file_text, "\\A\ufeff", ""), lit(_RECORD), 0
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_BODY})"?(.*)'
    body = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(body, regexp_extract(field, pattern, 2))
    ).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields without trimming them."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _quote(field: Column) -> Column:
    quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
    return when(field.rlike('[",\r\n]'), quoted).otherwise(field)


def join_fields(fields: Column) -> Column:
    """Serialize non-null fields as a CSV record; the inverse of `split_fields`."""
    return array_join(transform(fields, _quote), ",")
