"""Landing-zone readers: the preferred source and raw CSV uploads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldstats import schema as S


class SourceNotFound(FileNotFoundError):
    """None of the candidate locations exists."""


def is_missing(err: AnalysisException) -> bool:
    """Whether a read failed because nothing is stored at its path."""
    cond = (err.getCondition() or "") if hasattr(err, "getCondition") else ""
    return cond == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def preferred_source_scan(
    spark: SparkSession, candidates: Sequence[str], fmt: str = "parquet"
) -> DataFrame:
    """Read the first candidate location that exists.

    Only a missing location moves on to the next one; any other read error is
    raised as it is. When none exists a ``SourceNotFound`` names them all.
    """
    for path in candidates:
        try:
            return spark.read.format(fmt).load(path)
        except AnalysisException as err:
            if is_missing(err):
                continue
            raise
    raise SourceNotFound(f"no source found among: {', '.join(candidates)}")


# --- raw CSV uploads -------------------------------------------------------

_NEVER_NULL = "\u0000"


def _text_fields(line: Column) -> Column:
    """One CSV line's twelve text fields (quotes removed), and ``_bad``: the
    line itself if the parser finds too few or many fields or an open quote."""
    names = [f.name for f in S.UPLOAD_SCHEMA.fields]
    ddl = ", ".join(f"`{n}` string" for n in names)
    opts = {
        "nullValue": _NEVER_NULL, "emptyValue": "", "mode": "PERMISSIVE", "escape": '"', "columnNameOfCorruptRecord": "_bad",
    }
    return F.from_csv(line, f"{ddl}, `_bad` string", opts)


def _nulled(text: Column) -> Column:
    return F.when(~text.isin(*S.CSV_NULL_TOKENS), text)


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        whole = F.regexp_like(text, F.lit(r"^[+-]?[0-9]+$"))
        return F.when(whole, text.try_cast(dtype))
    if isinstance(dtype, T.DoubleType):
        number = F.regexp_like(text, F.lit(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(NaN|Infinity)$"))
        return F.when(number, text.try_cast(dtype))
    if isinstance(dtype, T.TimestampType):
        # Upload times are UTC wall-clock text: pin the offset explicitly.
        shaped = F.regexp_like(
            text, F.lit(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
        )
        parsed = F.try_to_timestamp(
            F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")
        )
        return F.when(shaped, parsed)
    raise TypeError(f"unsupported upload type {dtype}")


def csv_scan(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse uploaded CSV lines with the declared schema, keeping bad lines.

    ``lines`` has one row per text line: file_name, line_no and line. Line 1
    of each file is its header. Every other line becomes one row with the
    twelve typed columns and ``malformed``: a line without exactly twelve
    fields, or with a non-null value that does not parse as its type, keeps
    its position but gets null values and malformed = true. Columns of
    ``lines`` named in ``keep`` come along.
    """
    body = lines.filter(F.col("line_no") != 1)
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    parsed = body.select("file_name", "line_no", *keep, text.alias("_text"), _text_fields(text).alias("f"))

    # Stage the work in projections that reference earlier columns, so each
    # field is typed once and the line verdict is computed once per line.
    fields = S.UPLOAD_SCHEMA.fields
    raw = parsed.select(
        "file_name",
        "line_no",
        *keep,
        # The parser takes an empty line for one without faults.
        (F.col("f._bad").isNull() & (F.instr("_text", ",") > 0)).alias("_whole"),
        *[_nulled(F.col("f")[f.name]).alias(f"_raw_{f.name}") for f in fields],
    )
    typed = raw.select(
        "file_name",
        "line_no",
        *keep,
        "_whole",
        *[F.col(f"_raw_{f.name}") for f in fields],
        *[_typed(F.col(f"_raw_{f.name}"), f.dataType).alias(f.name) for f in fields],
    )
    values_ok = F.lit(True)
    for f in fields:
        values_ok = values_ok & (F.col(f"_raw_{f.name}").isNull() | F.col(f.name).isNotNull())
    judged = typed.select(
        "file_name",
        "line_no",
        *keep,
        *[f.name for f in fields],
        F.coalesce(F.col("_whole") & values_ok, F.lit(False)).alias("_good"),
    )
    return judged.select(
        "file_name",
        "line_no",
        *keep,
        *[F.when(F.col("_good"), F.col(f.name)).alias(f.name) for f in fields],
        (~F.col("_good")).alias("malformed"),
    )


def malformed_per_file(scanned: DataFrame) -> DataFrame:
    """Lines and malformed lines per uploaded file."""
    return scanned.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.sum(F.col("malformed").cast("long")).alias("malformed_lines"),
    )


UPLOAD_HEADER = ",".join(f.name for f in S.UPLOAD_SCHEMA.fields)


def unexpected_headers(lines: DataFrame) -> DataFrame:
    """Files whose header line is not the declared one (a pushed-down scan of line 1)."""
    header = F.regexp_replace(F.col("line"), r"\r$", "")
    first = lines.filter(F.col("line_no") == 1)
    return first.filter(header != F.lit(UPLOAD_HEADER)).select("file_name", F.col("line").alias("header"))


def read_csv_files(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """Read headed CSV files with the declared upload schema and null tokens.

    Every field is read as text (no inference pass over the data), then typed
    exactly as ``csv_scan`` types uploaded lines: the null tokens become null,
    and a row whose field count is wrong or whose value does not parse is kept
    with null values and malformed = true. ``infer_schema`` instead lets Spark
    infer the types, as a quick look at an unknown file.
    """
    if infer_schema:
        return spark.read.options(header="true", inferSchema="true").csv(path)
    fields = S.UPLOAD_SCHEMA.fields
    corrupt = "_corrupt_record"
    text_schema = T.StructType(
        [T.StructField(f.name, T.StringType()) for f in fields] + [T.StructField(corrupt, T.StringType())]
    )
    raw = (
        spark.read.schema(text_schema)
        .options(header="true", mode="PERMISSIVE", columnNameOfCorruptRecord=corrupt)
        .options(nullValue=_NEVER_NULL, emptyValue="")
        .csv(path)
        .withColumn("file_name", F.input_file_name())
    )
    nulled = raw.select(
        "file_name", corrupt, *[_nulled(F.col(f.name)).alias(f"_raw_{f.name}") for f in fields]
    )
    typed = nulled.select(
        "file_name",
        corrupt,
        *[F.col(f"_raw_{f.name}") for f in fields],
        *[_typed(F.col(f"_raw_{f.name}"), f.dataType).alias(f.name) for f in fields],
    )
    values_ok = F.col(corrupt).isNull()
    for f in fields:
        values_ok = values_ok & (F.col(f"_raw_{f.name}").isNull() | F.col(f.name).isNotNull())
    judged = typed.select(
        "file_name", *[f.name for f in fields], F.coalesce(values_ok, F.lit(False)).alias("_good")
    )
    return judged.select(
        "file_name",
        *[F.when(F.col("_good"), F.col(f.name)).alias(f.name) for f in fields],
        (~F.col("_good")).alias("malformed"),
    )
