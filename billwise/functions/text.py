"""Text and value rules expressed as native Spark column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from billwise import config

# A plain decimal number, optionally signed, with an optional fraction and exponent.
_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Four-digit year, two-digit month and two-digit day separated by hyphens.
_ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_string(value: str) -> str:
    """``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """``name`` as a quoted Spark SQL column reference; dots select nested fields, as in ``F.col``."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def strip_spaces(c: Column | str) -> Column:
    """Remove every space character; tabs and letter case are left alone."""
    return F.replace(_col(c), F.lit(" "), F.lit(""))


def trim_white_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def status_as_int(c: Column | str) -> Column:
    """Read a landed status text as an integer.

    The text is trimmed and read as a number; it is kept only when it is a
    whole number that fits an int. Empty, non-numeric or null text gives
    null, so ``'4'``, ``'4.0'`` and ``' 4 '`` all give 4.
    """
    if isinstance(c, str):
        # One SQL expression: building it costs a single call however often it is used.
        text = f"regexp_replace({sql_name(c)}, '^\\\\s+|\\\\s+$', '')"
        number = f"CASE WHEN {text} RLIKE {sql_string(_NUMBER_PATTERN)} THEN try_cast({text} AS DOUBLE) END"
        return F.expr(f"CASE WHEN {number} = floor({number}) THEN try_cast({number} AS INT) END")
    text = trim_white_space(c)
    number = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    whole = number.isNotNull() & (number == F.floor(number))
    return F.when(whole, number.try_cast("int"))


def is_whole_number(c: Column | str) -> Column:
    """True when a landed text, trimmed, is a whole number of any size; false for null."""
    text = trim_white_space(F.col(c) if isinstance(c, str) else c)
    number = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    return F.coalesce(number % 1 == 0, F.lit(False))


def is_calendar_date(c: Column | str) -> Column:
    """True when the text is a real calendar date written ``YYYY-MM-DD``.

    Null text gives false; ``'0000-00-00'`` and impossible days give false.
    """
    text = _col(c)
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.coalesce(text.rlike(_ISO_DATE_PATTERN) & parsed.isNotNull(), F.lit(False))


def contains_any(columns: Iterable[Column | str], keywords: Iterable[str]) -> Column:
    """True when any column contains any keyword as a case-sensitive substring.

    A null column never matches but does not block a match in another
    column. With no keywords the result is false.
    """
    keywords = list(keywords)
    columns = list(columns)
    if not keywords or not columns:
        return F.lit(False)
    if all(isinstance(c, str) for c in columns):
        # One SQL expression keeps plan construction to a single call however many terms.
        terms = [f"coalesce(contains({sql_name(c)}, {sql_string(k)}), false)" for c in columns for k in keywords]
        return F.expr(" OR ".join(terms))
    cols = [_col(c) for c in columns]
    terms = [F.coalesce(c.contains(F.lit(k)), F.lit(False)) for c in cols for k in keywords]
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def canonical_url(
    c: Column | str,
    marker: str = config.IMAGE_HOST_MARKER,
    prefix: str = config.IMAGE_CANONICAL_PREFIX,
) -> Column:
    """Canonicalise a URL that mentions ``marker`` anywhere.

    The result is ``prefix + marker`` followed by the text after the last
    occurrence of the marker; other values, and null, are unchanged.
    Applying it twice equals applying it once.
    """
    url = _col(c)
    rebuilt = F.concat(F.lit(prefix + marker), F.substring_index(url, marker, -1))
    return F.when(url.contains(marker), rebuilt).otherwise(url)


def null_placeholders(
    c: Column | str, tokens: Iterable[str] = config.PLACEHOLDER_TOKENS
) -> Column:
    """Turn empty text and exact placeholder tokens into null."""
    if isinstance(c, str):
        ref = sql_name(c)
        listed = ", ".join(sql_string(t) for t in ["", *tokens])
        return F.expr(f"CASE WHEN {ref} IN ({listed}) THEN CAST(NULL AS STRING) ELSE {ref} END")
    value = _col(c)
    missing = (value == F.lit("")) | value.isin(list(tokens))
    return F.when(missing, F.lit(None).cast("string")).otherwise(value)


def display_default(c: Column | str, fallback: str = config.MISSING_TEXT) -> Column:
    """Show the value as text, or ``fallback`` when it is null or empty."""
    text = _col(c).cast("string")
    return F.when(text.isNull() | (text == F.lit("")), F.lit(fallback)).otherwise(text)


def bill_label(number: Column | str, title: Column | str) -> Column:
    """``number: title``, or the number alone when the title is null or empty."""
    n, t = _col(number), _col(title)
    return F.when(t.isNull() | (t == F.lit("")), n).otherwise(F.concat(n, F.lit(": "), t))


# Characters that browser URI-component encoding leaves alone but Java URL
# encoding escapes, with the escape Java writes for each.
_URI_UNRESERVED_EXTRA = {"%21": "!", "%7E": "~", "%27": "'", "%28": "(", "%29": ")"}


def percent_encode_uri(c: Column | str) -> Column:
    """Percent-encode text as UTF-8 bytes with upper-case hex.

    Only ``A-Z a-z 0-9 - _ . ! ~ * ' ( )`` stay unescaped; a space becomes
    ``%20`` and a newline ``%0A``.
    """
    out = F.url_encode(_col(c))
    out = F.replace(out, F.lit("+"), F.lit("%20"))
    for escaped, plain in _URI_UNRESERVED_EXTRA.items():
        out = F.replace(out, F.lit(escaped), F.lit(plain))
    return out


def mail_link(email: Column | str, fallback: str = config.MISSING_TEXT) -> Column:
    """``mailto:`` link, or the fallback when the address is null or empty."""
    e = _col(email)
    return F.when(e.isNull() | (e == F.lit("")), F.lit(fallback)).otherwise(
        F.concat(F.lit("mailto:"), e)
    )


def map_search_link(
    address: Column | str,
    prefix: str = config.MAP_SEARCH_PREFIX,
    fallback: str = config.MISSING_TEXT,
) -> Column:
    """Map-search URL for a postal address, or the fallback when it is blank."""
    a = _col(address)
    return F.when(a.isNull() | (a == F.lit("")), F.lit(fallback)).otherwise(
        F.concat(F.lit(prefix), percent_encode_uri(a))
    )


def list_or_default(
    arr: Column | str, separator: str = "; ", fallback: str = config.NO_COMMITTEES_TEXT
) -> Column:
    """Join array elements in stored order, or the fallback for null or empty."""
    a = _col(arr)
    return F.when(a.isNull() | (F.size(a) == 0), F.lit(fallback)).otherwise(
        F.array_join(a, separator)
    )
