"""Read and write CSV and TSV files with headers: the vocabulary, the taxonomy and laboratory sample statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consensa.errors import MissingColumnsError
from consensa.sources.schemas import PROPORTION_COLUMNS

# The null marker used by statistical tools.
NOT_AVAILABLE = "NA"
_ESCAPED_NA = "\\NA"

# RFC 4180: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_delimited(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    *,
    separator: str = ",",
    null_text: str = "",
    line_breaks_in_values: bool = True,
) -> DataFrame:
    """Read ``columns`` as strings, matched by header name; other columns are ignored.

    Multiline files are not splittable, so each is read by a single task. Disable ``line_breaks_in_values`` to let
    Spark split a large file. The read fails if a record has the wrong number of fields (such as the continuation
    line of a multiline value) or if files in the same directory have different headers.
    """
    strict_options = {
        "enforceSchema": False,
        "mode": "FAILFAST",
        "columnPruning": False,
    }
    reader = spark.read.options(
        **_CSV_OPTIONS, **strict_options, sep=separator, nullValue=null_text
    )
    df = reader.csv(path, multiLine=line_breaks_in_values)
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{path} lacks the columns {', '.join(missing_columns)}"
        )
    return df.select(*columns)


def write_delimited(
    df: DataFrame,
    path: str,
    *,
    separator: str = ",",
    null_text: str = "",
    line_end: str = "\n",
) -> None:
    """Write ``df`` to a new directory of delimited files with headers that round-trip through ``read_delimited``."""
    df.write.options(
        **_CSV_OPTIONS, sep=separator, nullValue=null_text, lineSep=line_end
    ).csv(path)


def read_vocabulary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read concepts without surrogate keys. ``NA`` is a literal string here, and empty descriptions are not null."""
    # With a null marker that never occurs, only unquoted empty fields are null; quoted ones are empty strings.
    concepts_df = read_delimited(
        spark, path, ["concept_code", "codesystem", "description"], null_text="\0"
    )
    return concepts_df.fillna({"description": ""})


def write_statistics(df: DataFrame, path: str, *, separator: str = ",") -> None:
    r"""Write one line per row, with ``NA`` for null.

    Strings are backslash-escaped so they cannot be mistaken for a null or a line ending: a literal NA becomes ``\NA``,
    line breaks become ``\n`` and ``\r``, and backslashes are doubled.
    """
    escaped_columns = {
        name: _escape_text(F.col(name))
        for name, sql_type in df.dtypes
        if sql_type == "string"
    }
    write_delimited(
        df.withColumns(escaped_columns),
        path,
        separator=separator,
        null_text=NOT_AVAILABLE,
    )


def read_taxonomy_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read each ethnicity code's label and super-category, using the nulls and escaping of ``write_statistics``."""
    columns = ["ethnicity_id", "ethnicity_label", "ethnicity_supercat"]
    df = read_delimited(spark, path, columns, null_text=NOT_AVAILABLE)
    return df.withColumns({column: _unescape_text(F.col(column)) for column in columns})


def read_sample_stats_tsv(
    spark: SparkSession, path: str, *, line_breaks_in_values: bool = False
) -> DataFrame:
    """Read each sample's participant ID and predicted proportions; ``NA`` and non-numeric proportions become null.

    Large files are split across tasks unless ``line_breaks_in_values`` is set to allow unescaped line breaks.
    """
    proportion_columns = list(PROPORTION_COLUMNS.values())
    df = read_delimited(
        spark,
        path,
        ["participant_id", *proportion_columns],
        separator="\t",
        null_text=NOT_AVAILABLE,
        line_breaks_in_values=line_breaks_in_values,
    )
    numeric_columns = {
        column: F.col(column).try_cast("double") for column in proportion_columns
    }
    return df.withColumns(
        {"participant_id": _unescape_text(F.col("participant_id")), **numeric_columns}
    )


def _escape_text(text: Column) -> Column:
    escaped = _apply_replacements(text, {"\\": "\\\\", "\n": "\\n", "\r": "\\r"})
    return F.when(text == NOT_AVAILABLE, _ESCAPED_NA).otherwise(escaped)


def _unescape_text(text: Column) -> Column:
    parts = F.transform(
        F.split(text, r"\\\\"),
        lambda part: _apply_replacements(part, {"\\n": "\n", "\\r": "\r"}),
    )
    unescaped = F.when(text == _ESCAPED_NA, NOT_AVAILABLE).when(
        text.contains("\\"), F.array_join(parts, "\\")
    )
    return unescaped.otherwise(text)


def _apply_replacements(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
