"""Text and address normalisation, and placeholders for missing values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    greatest,
    length,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract_all,
    upper,
)

# Placeholders: cleaning writes the first two, the models and reports write the third.
NO_CATEGORY = "sem_categoria"
NO_PAYMENT_TYPE = "not_defined"
UNKNOWN = "unknown"

# Every character with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

ZIP_WIDTH = 5


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` alone removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def pad_zip(zip_code: Column, width: int = ZIP_WIDTH) -> Column:
    """Left-pad a zip prefix to restore its leading zeros. Longer values are not truncated."""
    return lpad(zip_code, greatest(length(zip_code), lit(width)), "0")


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def unknown_if_null(text: Column | str) -> Column:
    """Replace null with 'unknown'."""
    return coalesce(text, lit(UNKNOWN))


def category_label(category: Column | str) -> Column:
    """Return a cleaned category's report label, mapping null and `NO_CATEGORY` to 'unknown'."""
    return unknown_if_null(nullif(category, lit(NO_CATEGORY)))


def words(text: Column) -> Column:
    """Tokenize text in any script into case-folded words. Each symbol (e.g. emoji) is a token."""
    casefolded = lower(upper(text))
    return regexp_extract_all(casefolded, lit(r"[\p{L}\p{M}\p{N}]+|\p{So}"), 0)
