"""Trimming, tokenization and field extraction for titles and link attributes."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    concat_ws,
    lit,
    lower,
    md5,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sort_array,
    substring,
    translate,
    try_element_at,
    when,
)

NO_BREAK_SPACE = "\u00a0"

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches the onclick handler that identifies an offer link's shop on the comparison site.
SHOP_HANDLER = r"(?s)clickShop\('(.*)'\)"

_ACCENTED = "".join(
    c for c in map(chr, range(0xC0, 0x250)) if unicodedata.normalize("NFD", c) != c
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", c)[0] for c in _ACCENTED)

# Spark reads this partition value back as null, and also writes it for empty strings.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_PACK_SIZE = (
    r"(?U)(?<!\S)(?:[0-9]+(?:[.,][0-9]+)?\s*(?:[mM][lL]|[gG])|[nN][0-9]+)(?!\S)"
)


def trim_white_space(text: Column) -> Column:
    """Trim all Unicode whitespace; Spark's `trim` would leave line breaks and no-break spaces."""
    return btrim(text, lit(WHITE_SPACE))


def extract_group(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match; null if there is no match or the group is empty."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def clean_title(fragments: Column) -> Column:
    """Concatenate a listing cell's text fragments into a trimmed title."""
    return trim_white_space(array_join(fragments, ""))


def shop_from_onclick(onclick: Column) -> Column:
    """Extract the shop id from an offer link's onclick handler. The id may contain apostrophes."""
    return extract_group(onclick, SHOP_HANDLER)


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of letters and decimal digits, preserving order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]+"), 0)


def token_set(text: Column) -> Column:
    """Return the distinct `words`, sorted so that equal sets compare as equal arrays."""
    return sort_array(array_distinct(words(text)))


def fold_accents(text: Column) -> Column:
    """Strip accents from Latin letters, whether precomposed or written as combining marks."""
    return translate(regexp_replace(text, r"\p{M}", ""), _ACCENTED, _UNACCENTED)


def safe_path_name(name: Column) -> Column:
    """Return `name` if it is usable as a file or partition name, otherwise join its prefix, MD5 hash and suffix."""
    # File names are limited to 255 bytes, and percent-encoding may expand a punctuation character to three bytes.
    encoded_size = octet_length(name) + 2 * regexp_count(
        name, lit(r"[\p{Punct}\p{Cntrl}]")
    )
    is_valid = encoded_size.between(1, 220) & (name != _NULL_PARTITION)
    fallback_parts = [substring(name, 1, 20), md5(name), right(name, lit(24))]
    return when(is_valid, name).otherwise(concat_ws("~", *fallback_parts))


def last_pack_size(title: Column) -> Column:
    """Extract the last pack size in a title verbatim, such as `40ml`, `4,5 g` or `N30`; null if there is none."""
    return try_element_at(regexp_extract_all(title, lit(_PACK_SIZE), 0), lit(-1))


def pack_amount(pack_size: Column) -> Column:
    """Parse the numeric amount from a `last_pack_size` value."""
    return translate(regexp_extract(pack_size, "[0-9.,]+", 0), ",", ".").try_cast(
        "double"
    )


def pack_unit(pack_size: Column) -> Column:
    """Return the unit of a `last_pack_size` value: `ml`, `g` or `piece`."""
    return (
        when(pack_size.rlike("^[nN]"), "piece")
        .when(pack_size.rlike("[gG]"), "g")
        .when(pack_size.isNotNull(), "ml")
    )
