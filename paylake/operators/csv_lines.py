"""Payment export files as lines: header mapping, typing and quarantine.

Export files arrive as lines (file_name, line_no, line).  Each file's first
line is its header and columns map by header name, so files whose columns
come in another order still load.  A line is quarantined when it repeats the
header, has a different field count, or has a step, amount or isFraud that
is not a number; a step or isFraud must be a whole one.  All of it is column expressions plus one join of lines to
their file's header; no line is handled in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.config import run_dir

# Export column -> payments column, for the columns that are loaded.
COLUMN_MAP = {
    "step": "step",
    "type": "type",
    "amount": "amount",
    "nameOrig": "customer_id",
    "oldbalanceOrg": "old_balance",
    "newbalanceOrig": "new_balance",
    "isFraud": "is_fraud",
}
# Export columns that must parse as numbers for a line to load.
NUMERIC_REQUIRED = ("step", "amount", "isFraud")

# Plain or scientific notation; NaN, Infinity and suffixes such as 12d are no numbers here.
_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Put for each comma that separates fields; export files are text and hold no such characters.
_SEPARATOR = "\0\1"


def _unquote(f: Column) -> Column:
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(f)


def split_fields(line: Column) -> Column:
    """CSV fields of one line, quotes removed and doubled quotes undone; inner text unchanged.

    A comma separates fields if an even number of quotes follows it.  The line is cut at its
    quotes, so the work grows with its length only, however many quotes it holds.
    """

    def separate(pieces: Column) -> Column:
        return F.transform(
            pieces, lambda p, i: F.when((F.size(pieces) - i) % 2 == 1, F.replace(p, F.lit(","), F.lit(_SEPARATOR))).otherwise(p)
        )

    # As the element of an array, the pieces are made once and not again for each of them.
    outside = F.transform(F.array(F.split(line, '"', -1)), separate)[0]
    return F.transform(F.split(F.array_join(outside, '"'), _SEPARATOR, -1), _unquote)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-header, non-empty line with its fields, its file's header fields and a reason (null if good)."""
    clean = lines.select("file_name", "line_no", "line", F.regexp_replace("line", r"\r$", "").alias("text"))
    headers = clean.where(F.col("line_no") == 1).select(
        "file_name", F.col("text").alias("header_text"), split_fields(F.col("text")).alias("header")
    )
    body = clean.where((F.col("line_no") != 1) & (F.col("text") != ""))
    joined = body.join(headers, "file_name").withColumn("fields", split_fields(F.col("text")))

    def field(name: str) -> Column:
        pos = F.array_position(F.col("header"), F.lit(name))
        return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))

    def number(name: str) -> Column:
        return F.when(field(name).rlike(_NUMBER), field(name).try_cast("double"))

    def whole(name: str) -> Column:
        """A whole number in any notation, exactly as written; fractions are refused."""
        exact = F.when(field(name).rlike(_NUMBER), F.trim(field(name)).try_cast("decimal(38,18)"))
        return F.when(exact == F.floor(exact), exact.try_cast("bigint"))

    required = {"step": whole("step"), "amount": number("amount"), "isFraud": whole("isFraud")}
    bad_number = F.lit(False)
    for name in NUMERIC_REQUIRED:
        bad_number = bad_number | required[name].isNull()
    reason = (
        F.when(F.col("text") == F.col("header_text"), F.lit("header"))
        .when(F.size("fields") != F.size("header"), F.lit("field_count"))
        .when(bad_number, F.lit("bad_number"))
    )
    typed = {
        "step": required["step"],
        "type": field("type"),
        "amount": required["amount"],
        "customer_id": field("nameOrig"),
        "old_balance": number("oldbalanceOrg"),
        "new_balance": number("newbalanceOrig"),
        "is_fraud": required["isFraud"],
    }
    return joined.select(
        "file_name", "line_no", "line", reason.alias("reason"), *[v.alias(k) for k, v in typed.items()]
    )


def loaded_payments(lines: DataFrame) -> DataFrame:
    """Good lines as typed payments with their file and line number."""
    return (
        classify_lines(lines)
        .where(F.col("reason").isNull())
        .select("file_name", "line_no", *COLUMN_MAP.values())
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Refused lines: file_name, line_no, line as stored, reason."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def split_files(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """(file_name, block, at, line): the lines of all files under ``path``, large files cut into blocks.

    ``at`` rises by one from line to line within a block.  Store the result before numbering
    it.  In a folder made of ``file_name=...`` folders, those give the names.
    """
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", glob).text(path)
    name = F.col("file_name").cast("string") if "file_name" in lines.columns else F.col("_metadata.file_name")
    block = F.col("_metadata.file_block_start").alias("block")
    return lines.select(name.alias("file_name"), block, F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))


def number_lines(blocks: DataFrame) -> DataFrame:
    """(file_name, line_no, line) of stored ``split_files`` rows; line numbers count from 1 in each file.

    Only the number of lines of each block is summed up, so no task holds a whole file.
    """
    runs = blocks.groupBy("file_name", "block").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = F.sum("n").over(Window.partitionBy("file_name").orderBy("block")) - F.col("n")
    starts = runs.select("file_name", "block", (before - F.col("first") + 1).alias("shift"))
    return blocks.join(starts, ["file_name", "block"]).select("file_name", (F.col("at") + F.col("shift")).alias("line_no"), "line")


def read_export_lines(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Read export files as (file_name, line_no, line), one row per physical line."""
    stored = f"{run_dir(spark, 'export_lines')}/lines"
    split_files(spark, path, glob).write.parquet(stored)
    return number_lines(spark.read.parquet(stored))
