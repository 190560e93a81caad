"""Read and write JSON Lines, the import and export format of hosted stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastesync.functions.metadata import record_to_json
from tastesync.sources.schemas import TEXT, build_struct


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one UTF-8 line per row to a new folder, with explicit nulls and ISO-8601 timestamps."""
    df.select(record_to_json(df.schema)).write.text(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Return each ``line`` and its ``record``, null unless the whole line matches ``schema``."""
    # Spark's parser stops after the first value. Trailing text may be valid inside an enclosing
    # object or an enclosing array, but never both, so checking both detects it.
    envelope = F.concat(F.lit('{"record":'), "value", F.lit("}"))
    parsed = F.from_json(
        envelope,
        build_struct(record=schema, damaged=TEXT),
        {"columnNameOfCorruptRecord": "damaged", "allowSingleQuotes": "false"},
    )
    lines_df = spark.read.text(path).select(
        F.col("value").alias("line"), F.inline(F.array(parsed))
    )
    is_single_value = F.json_array_length(F.concat(F.lit("["), "line", F.lit("]"))) == 1
    is_valid = F.col("damaged").isNull() & is_single_value
    return lines_df.select("line", F.when(is_valid, F.col("record")).alias("record"))
