"""Read nested participant records from JSON Lines files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from consensa.sources.schemas import SCHEMAS

MALFORMED_LINE = "broken_line"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misfit",
}


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records from UTF-8 files, matching JSON keys by name; the ``group`` key maps to ``group_code``.

    Missing keys become null and unknown keys are ignored. A line that is not exactly one complete object, or has a type
    mismatch, is returned as raw text in ``broken_line``. Its other columns are null, except for ``id`` when it can be
    recovered, so that withdrawals also match malformed lines. Large files are split across tasks.
    """
    line = F.col("value")
    json_schema = f"{SCHEMAS['participant_record'].replace('group_code', '`group`')}, _misfit string"
    parsed_df = spark.read.text(path, lineSep="\n").withColumn(
        "record", F.from_json(line, json_schema, _STRICT_JSON_OPTIONS)
    )
    validated_df = parsed_df.withColumn(
        "is_whole", F.col("record._misfit").isNull() & _is_single_json_object(line)
    )
    is_valid = F.col("is_whole")
    fields = {
        name: F.when(is_valid, F.col("record")[name.replace("group_code", "group")])
        for name in StructType.fromDDL(SCHEMAS["participant_record"]).names
    }
    id_fragment = F.regexp_extract(line, r'"id"\s*:\s*(?:"(?:[^"\\]|\\.)*+"|[0-9]+)', 0)
    fields["id"] = fields["id"].otherwise(
        F.get_json_object(F.concat(F.lit("{"), id_fragment, F.lit("}")), "$.id")
    )
    fields[MALFORMED_LINE] = F.when(~is_valid, line)
    return validated_df.select(*[value.alias(name) for name, value in fields.items()])


def _is_single_json_object(line: Column) -> Column:
    """Check that ``line`` is exactly one JSON object with no trailing content.

    Spark stops parsing after the first value, so the line is wrapped in an array, followed by its own hash as a
    sentinel, to force a full parse.
    """
    sentinel = F.md5(line)
    elements = F.from_json(
        F.concat(F.lit("["), line, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return line.rlike(r"^\s*\{") & F.get(elements, 1).eqNullSafe(sentinel)
