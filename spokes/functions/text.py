"""Text cleaning: category codes, e-mail and phone numbers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted e-mail shape, applied to the raw text before any trimming.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# A phone is usable when the raw text is a whole integer: an optional leading plus, then digits only.
_PHONE_RE = r"^\+?([0-9]+)\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def standardize(
    col: Column | str,
    mapping: Mapping[str, Sequence[str]],
    default: str,
    trim: bool = False,
) -> Column:
    """Map case-insensitive synonyms to a standard code.

    ``mapping`` is code -> accepted spellings (already lower case). The input is
    lower-cased, and trimmed first only when ``trim`` is set, so padded values fall
    through to ``default`` otherwise. NULL takes the default.
    """
    c = _c(col)
    key = F.lower(F.trim(c) if trim else c)
    expr = None
    for code, spellings in mapping.items():
        cond = key.isin(*spellings)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def clean_email(col: Column | str) -> Column:
    """Lower-cased, trimmed address when the raw text has the accepted shape, else NULL.

    The shape is checked on the raw text, so a padded address is rejected.
    """
    c = _c(col)
    return F.when(c.rlike(EMAIL_PATTERN), F.lower(F.trim(c))).otherwise(F.lit(None).cast("string"))


def clean_phone(col: Column | str, keep: int = 10) -> Column:
    """The last ``keep`` characters of the number's decimal form, else NULL.

    The raw text must be a whole integer (optional leading '+', digits only). Its
    decimal form drops the sign and leading zeros; shorter numbers stay whole.
    """
    c = _c(col)
    digits = F.regexp_extract(c, _PHONE_RE, 1)
    decimal_form = F.regexp_replace(digits, r"^0+(?=[0-9])", "")
    cut = F.when(F.length(decimal_form) > keep, F.substring(decimal_form, -keep, keep)).otherwise(decimal_form)
    return F.when(c.rlike(_PHONE_RE), cut).otherwise(F.lit(None).cast("string"))


def is_blank(col: Column | str) -> Column:
    """NULL or only spaces."""
    c = _c(col)
    return c.isNull() | (F.trim(c) == "")
