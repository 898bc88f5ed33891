"""Column expressions for cleaning the text of result pages and tables.

All functions build JVM-side expressions (no Python UDFs), so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# ``nfc`` runs on executors; shipping it by value means executors need only
# pyspark and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The no-break space U+00A0, used on result pages between digit groups.
NBSP = "\u00a0"

# Leading or trailing Unicode white space, no-break space and the
# information separators U+001C..U+001F included.  Spark's ``trim`` only
# removes ASCII spaces, so it cannot be used for page text.
_EDGE_WHITESPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"

# Every run of Unicode white space, no-break space included.
_WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"

# A plain decimal number, optionally signed, with an optional exponent.
# Surrounding ASCII white space is allowed, as in Spark's own casts.
_DECIMAL_NUMBER = r"^[ \t\n\r\f]*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*$"

# A whole number as a strict integer reading accepts it: optional sign, ASCII
# digits, surrounding ordinary spaces allowed.
_STRICT_INTEGER = r"^ *[+-]?[0-9]+ *$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Trim Unicode white space, no-break space included, from both ends."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def remove_nbsp(c) -> Column:
    """Delete every no-break space (the digit-group separator)."""
    return F.replace(_col(c), F.lit(NBSP), F.lit(""))


def remove_label(c, label: str) -> Column:
    """Delete every occurrence of a literal label, not only a prefix."""
    return F.replace(_col(c), F.lit(label), F.lit(""))


def fold_whitespace(c) -> Column:
    """Replace every run of white space by one space and trim both ends."""
    return strip_text(F.regexp_replace(_col(c), _WHITESPACE_RUN, " "))


def format_template(template: str, value) -> Column:
    """Put a value into the ``{}`` slot of a template.

    ``format_string`` would treat ``%`` in URLs as a format directive, so the
    slot is filled by plain text replacement.
    """
    return F.replace(F.lit(template), F.lit("{}"), _col(value).cast("string"))


def default_if_empty(c, default: str = "0") -> Column:
    """Empty text becomes ``default``; anything else (a dash too) is kept."""
    c = _col(c)
    return F.when(c == "", F.lit(default)).otherwise(c)


def normalize_key(c) -> Column:
    """Upper-case a code as text; not trimmed, null stays null."""
    return F.upper(_col(c).cast("string"))


def normalize_code_argument(code: str) -> str:
    """A region code given by a user: surrounding white space dropped, upper case."""
    return code.strip().upper()


def lenient_int(c) -> Column:
    """Read vote text as a number the lenient way.

    Every no-break space is removed, then the text is read as a decimal or
    exponent number and truncated toward zero.  Null, empty text, dashes,
    decimal commas and anything else that is not such a number give 0.
    Plain numbers go through ``decimal`` rather than ``double`` so that large
    counts stay exact.
    """
    text = remove_nbsp(_col(c).cast("string"))
    # Casting a decimal rounds, so the fraction goes first; with an exponent it may hold whole digits.
    whole = F.when(text.rlike("[eE]"), text.try_cast("double").try_cast("bigint")).otherwise(
        F.regexp_replace(text, r"\.\d*", "").try_cast("decimal(38,0)").try_cast("bigint"))
    number = F.when(text.rlike(_DECIMAL_NUMBER), whole)
    return F.coalesce(number, F.lit(0).cast("bigint"))


def is_strict_integer(c) -> Column:
    """True when text is a sign and ASCII digits, with optional outer spaces."""
    return F.coalesce(_col(c).rlike(_STRICT_INTEGER), F.lit(False))


def whole_number(c) -> Column:
    """Text of an optional sign and ASCII digits, nothing else, as bigint.

    Anything else, and a number that bigint can't hold, is null.
    """
    text = _col(c).cast("string")
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def strict_int(c) -> Column:
    """Cast to integer and fail the query on anything that is not a number.

    With ANSI mode on (Spark's default) a bad value raises an error.
    """
    return _col(c).cast("bigint")


def count_text_to_long(c) -> Column:
    """A page count such as ``2 500`` (no-break or ordinary spaces) as bigint.

    Spaces are removed; the rest must be an optionally signed whole number,
    otherwise the result is null.
    """
    text = F.regexp_replace(_col(c), r"[\x{a0} ]", "")
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def percent_text_to_double(c) -> Column:
    """A page percentage such as ``60,00`` as double; null if not a number.

    Spaces are removed and one decimal comma is read as a decimal point.
    """
    text = F.regexp_replace(_col(c), r"[\x{a0} ]", "")
    text = F.when(F.size(F.split(text, ",")) <= 2, F.replace(text, F.lit(","), F.lit(".")))
    return F.when(text.rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"),
                  text.try_cast("double"))


def rewrite_url_for_year(url, token, base_token: str = "ps2017nss") -> Column:
    """Swap the base year's path token for another year's token.

    Every occurrence is replaced, case-sensitively; a null token keeps the
    URL unchanged.
    """
    return F.replace(_col(url), F.lit(base_token), F.coalesce(_col(token), F.lit(base_token)))


def _nfc_series(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def nfc(c) -> Column:
    """Unicode NFC normalisation (composed form).

    Spark has no built-in for it, so this is an Arrow-batched pandas UDF;
    apply it to distinct values, not to every row of a large table.
    """
    return F.pandas_udf(_nfc_series, "string")(_col(c))
