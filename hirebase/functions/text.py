"""Text expressions: CSV fields of one record, the blank test, name folding.

A record has fields separated by commas, each optionally in double quotes, a
doubled quote inside quotes standing for one quote, an unclosed quote running to
the end of the record, nothing trimmed.  Characters after a closing quote belong to
the same field, and a quote inside an unquoted field is an ordinary character.  An
empty record has no fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points the blank-field test treats as whitespace: the 29 characters for
# which Python's str.isspace() is true (ASCII controls 9-13 and 28-31, space,
# NEL, no-break space, ogham space, the U+2000 block spaces, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space).
WHITESPACE_CODEPOINTS = (
    0x0009, 0x000A, 0x000B, 0x000C, 0x000D, 0x001C, 0x001D, 0x001E, 0x001F, 0x0020,
    0x0085, 0x00A0, 0x1680, 0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006,
    0x2007, 0x2008, 0x2009, 0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)

# The same set as a regular-expression class; both Java and RE2 read \x{...}.
WS_CLASS = "".join(f"\\x{{{cp:04X}}}" for cp in WHITESPACE_CODEPOINTS)
_NON_WS = f"[^{WS_CLASS}]"

# One CSV field, preceded by the comma that starts it (the line gets a leading
# comma so that every field has one).  A quoted field takes its quoted body
# possessively, an optional closing quote and any characters after it.
_FIELD_TOKEN = ',("(?:[^"]|"")*+"?[^,]*|[^,]*)'
_QUOTED_BODY = '^"((?:[^"]|"")*+)'
_AFTER_CLOSING_QUOTE = '(?s)^"(?:[^"]|"")*+"(.*)$'


# Whole fields with their commas, then one whose quote isn't closed.
_OPEN_QUOTE = r'\A(?:(?:"(?:[^"]|"")*+"[^,]*+|(?!")[^,]*+),)*+"(?:[^"]|"")*+\z'


def leaves_quote_open(line: Column) -> Column:
    """True if a line that starts a record ends within a quoted field, which the next line continues."""
    return line.rlike(_OPEN_QUOTE)


def _unquote(token: Column) -> Column:
    body = F.replace(F.regexp_extract(token, _QUOTED_BODY, 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(token, _AFTER_CLOSING_QUOTE, 1)
    return F.when(token.startswith('"'), F.concat(body, tail)).otherwise(token)


def csv_fields(line: Column | str) -> Column:
    """The parsed fields of a CSV line as ``array<string>``; empty for an empty line.

    A line without any double quote is split on commas directly (the common
    case, evaluated in generated code); only quoted lines go through the
    tokenizing expression.
    """
    line = F.col(line) if isinstance(line, str) else line
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_TOKEN), 1)
    return (F.when(line == "", F.array().cast("array<string>"))
            .when(~line.contains('"'), F.split(line, ",", -1))
            .otherwise(F.transform(tokens, _unquote)))


# A line without quotes has a blank field when some stretch between commas (or
# the line's ends) holds only whitespace.
_BLANK_IN_PLAIN_LINE = f"(?:^|,)[{WS_CLASS}]*(?:,|$)"
# Most lines need no search for one: each field starts with a visible ASCII character.
_VISIBLE_STARTS = r"\A[!-+\--~][^,]*+(?:,[!-+\--~][^,]*+)*+\z"


def may_have_blank_field(line: Column) -> Column:
    """False only when no field of the line can be blank; exact for lines without quotes."""
    return line.contains('"') | (~line.rlike(_VISIBLE_STARTS) & line.rlike(_BLANK_IN_PLAIN_LINE))


def is_blank(value: Column) -> Column:
    """True when a string is empty or holds only whitespace (NULL counts as blank)."""
    return F.coalesce(~value.rlike(_NON_WS), F.lit(True))


def has_blank_field(fields: Column) -> Column:
    """True when any field of the array is blank."""
    return F.exists(fields, is_blank)


def blank_field_position(fields: Column) -> Column:
    """1-based position of the first blank field, NULL when there is none."""
    pos = F.array_position(F.transform(fields, is_blank), True)
    return F.when(pos > 0, pos.cast("int"))


# The whitespace characters themselves, for trimming without a regular expression.
WS_CHARS = "".join(chr(cp) for cp in WHITESPACE_CODEPOINTS)


def trim_whitespace(value: Column) -> Column:
    """Strip leading and trailing whitespace (the full Unicode set above)."""
    return F.btrim(value, F.lit(WS_CHARS))


def fold_name(value: Column) -> Column:
    """Case- and padding-insensitive key of a name: trimmed, then lower-cased.

    Lower-casing uses full Unicode case mapping; accents are kept, so 'é'
    and 'e' stay different.
    """
    return F.lower(trim_whitespace(value))


def join_fields(fields: Column) -> Column:
    """Fields joined with single commas and no quoting, as the reject file holds them."""
    return F.array_join(fields, ",", "")
