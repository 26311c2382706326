"""Predicates on raw ethnicity codes. Comparisons are exact, and a null code yields null."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from consensa.codes import LEGACY_CODES, OTHER_CODE, UNKNOWN_CODES, USABLE_CODES


def is_usable(code: Column) -> Column:
    """Check whether the code identifies a specific ethnic category."""
    return code.isin(*USABLE_CODES)


def is_other(code: Column) -> Column:
    """Check whether the code is the catch-all category."""
    return code == OTHER_CODE


def is_unknown(code: Column) -> Column:
    """Check whether the code means "not known" or "not stated"."""
    return code.isin(*UNKNOWN_CODES)


def is_legacy(code: Column) -> Column:
    """Check whether the code belongs to the retired one-digit scheme."""
    return code.isin(*LEGACY_CODES)


def tidied(code: Column) -> Column:
    """Trim spaces and upper-case ASCII letters only; ``upper`` would also map Unicode look-alikes to valid codes."""
    return F.translate(F.trim(code), string.ascii_lowercase, string.ascii_uppercase)
