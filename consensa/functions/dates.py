"""Parsing of date strings from input feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def leading_date(text: Column) -> Column:
    """Parse the yyyy-MM-dd prefix of ``text``, ignoring any suffix. Return null if it is not a valid date.

    A plain cast is too lenient: it parses ``2016`` as 1 January and accepts whitespace padding.
    """
    return F.when(
        text.rlike(_ISO_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )
