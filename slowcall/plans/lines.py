"""Jobs over landed record lines (``request_lines``) and written outcome text (``output_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowcall.session import use_utc, work_dir
from slowcall.sinks.text import write_table
from slowcall.sources.lines import parse_lines, split_records
from slowcall.sources.tables import read_table

# Output folder whose lines the scan jobs read, and its parent-relative form.
SCANNED_OUTPUT_DIR = "out/run-9"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "request_lines")


def parse_record_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line validated as a ``key,cost`` record, bad ones flagged with a reason."""
    parsed = parse_lines(_lines(spark, tables_dir))
    return parsed.select("line_id", "key", "cost_ms", "ok", "reason")


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line that is not a valid record, with its file, line number and reason.

    The lines are written to a quarantine table, which is returned read back.
    """
    parsed = parse_lines(_lines(spark, tables_dir))
    bad = parsed.filter(~F.col("ok")).select("file_name", "line_no", "value", "reason")
    path = f"{work_dir(spark, 'quarantine')}/bad_lines"
    write_table(bad, path)
    return spark.read.parquet(path)


def scan_record_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines read leniently as records stamped with their read time; bad lines are set aside."""
    quarantine = f"{work_dir(spark, 'scan-records')}/quarantine"
    return split_records(_lines(spark, tables_dir), quarantine, where=["file_name", "line_no"])


def _output(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "output_lines")


def _in_folder(file_name: str, folder: str):
    """True for files directly in ``folder`` (not in subfolders or sibling folders)."""
    return F.regexp_extract(F.col(file_name), r"^(.*)/[^/]*$", 1) == F.lit(folder)


def outcome_text_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: written lines, and lines containing ``Success``, ``Failure`` or neither."""
    o = _output(spark, tables_dir)
    ok = F.col("value").contains("Success")
    bad = F.col("value").contains("Failure")
    return o.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(ok).alias("n_success"),
        F.count_if(bad).alias("n_failure"),
        F.count_if(~ok & ~bad).alias("n_other"),
    )


def scan_text_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the files directly in the scanned output folder."""
    o = _output(spark, tables_dir)
    return o.filter(_in_folder("file_name", SCANNED_OUTPUT_DIR)).select("value")


def scan_text_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file directly in the scanned output folder: line count and blank-line count."""
    o = _output(spark, tables_dir).filter(_in_folder("file_name", SCANNED_OUTPUT_DIR))
    return o.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("value") == "").alias("n_blank")
    )


# Patterns of written outcome text.  A line is a bare ``Success(...)`` or
# ``Failure(...)`` marker, a marker keyed as ``(<key>,<marker>)``, either of
# those after a ``Record(<key>,<cost>,<epoch_ms>)`` as ``(Record(...),<rest>)``,
# or a success whose value pairs a Record with the result text.
RECORD_LINE = r"^\(Record\((.*),(-?[0-9]+),(-?[0-9]+)\),(.*)\)$"
KEYED_MARKER = r"^\((.*?),((?:Success|Failure)\(.*\))\)$"
MARKER = r"^(Success|Failure)\((.*)\)$"
# The result text right-aligns the key, so only spaces before it are padding;
# exactly one space separates it from the bar.  A measured time may follow the cost.
RESULT_TEXT = r"\[ *(.*?) \| +(-?[0-9]+)(?: \| +(-?[0-9]+))? *\]"
ERROR_TYPE = r"^([A-Za-z_$][A-Za-z0-9_$.]*)"


def _match(col, pattern: str, group: int):
    """The group of a full match, or null when the text does not match."""
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, group))


def parse_outcome_text(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse written outcome lines back into columns.

    Adds ``shape`` (``bare``, ``keyed``, ``record``, ``record_keyed`` or
    ``unparsed`` for blank and cut lines), ``status`` (``success`` or
    ``failure``), ``key`` (of a keyed marker), ``record_key``,
    ``record_cost_ms``, ``record_epoch_ms``, the result text's ``result_key``,
    ``result_cost_ms`` and ``result_elapsed_ms``, and a failure's ``error_type``.
    All of it is regular expressions evaluated in the JVM.
    """
    v = F.col(value)
    rest = F.coalesce(_match(v, RECORD_LINE, 4), v)
    marker = F.coalesce(_match(rest, KEYED_MARKER, 2), rest)
    kind = _match(marker, MARKER, 1)
    body = _match(marker, MARKER, 2)
    has_record = v.rlike(RECORD_LINE)
    keyed = rest.rlike(KEYED_MARKER)
    shape = (
        F.when(kind.isNull(), F.lit("unparsed"))
        .when(has_record & keyed, F.lit("record_keyed"))
        .when(has_record, F.lit("record"))
        .when(keyed, F.lit("keyed"))
        .otherwise(F.lit("bare"))
    )
    ok = kind == F.lit("Success")
    return lines.select(
        "*",
        shape.alias("shape"),
        F.lower(kind).alias("status"),
        _match(rest, KEYED_MARKER, 1).alias("key"),
        _match(v, RECORD_LINE, 1).alias("record_key"),
        _match(v, RECORD_LINE, 2).cast("bigint").alias("record_cost_ms"),
        _match(v, RECORD_LINE, 3).cast("bigint").alias("record_epoch_ms"),
        F.when(ok, F.nullif(F.regexp_extract(body, RESULT_TEXT, 1), F.lit(""))).alias("result_key"),
        F.when(ok, F.nullif(F.regexp_extract(body, RESULT_TEXT, 2), F.lit(""))).cast("bigint").alias("result_cost_ms"),
        F.when(ok, F.nullif(F.regexp_extract(body, RESULT_TEXT, 3), F.lit(""))).cast("bigint").alias("result_elapsed_ms"),
        F.when(~ok, F.nullif(F.regexp_extract(body, ERROR_TYPE, 1), F.lit(""))).alias("error_type"),
    )


def outcome_text_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every written outcome line parsed back into its run, shape, status, key, record and result."""
    parsed = parse_outcome_text(_output(spark, tables_dir))
    return parsed.select(
        "line_id", "run_id", "shape", "status", "key", "record_key", "record_cost_ms", "record_epoch_ms",
        "result_key", "result_cost_ms", "result_elapsed_ms", "error_type",
    )


# Expected results as SQL (DuckDB, with the tables as views), checked by the tests.

_PARSED = """
WITH l AS (SELECT *, CASE WHEN suffix(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END AS line
           FROM request_lines),
f AS (SELECT *, split_part(line, ',', 1) AS k, strpos(line, ',') > 0 AS has_comma,
             CASE WHEN strpos(line, ',') > 0 THEN split_part(line, ',', 2) END AS f1 FROM l),
p AS (SELECT *, CASE WHEN line = '' THEN 'empty'
                     WHEN NOT has_comma THEN 'missing_cost'
                     WHEN NOT regexp_full_match(f1, '[0-9]+') THEN 'bad_cost'
                     WHEN TRY_CAST(f1 AS BIGINT) IS NULL THEN 'overflow' END AS reason FROM f)
"""

PARSE_RECORD_LINES_SQL = _PARSED + """
SELECT line_id, CASE WHEN reason IS NULL THEN k END AS key,
       CASE WHEN reason IS NULL THEN TRY_CAST(f1 AS BIGINT) END AS cost_ms,
       reason IS NULL AS ok, reason
FROM p
"""

QUARANTINE_BAD_LINES_SQL = _PARSED + """
SELECT file_name, line_no, value, reason FROM p WHERE reason IS NOT NULL
"""

OUTCOME_TEXT_STATUS_COUNTS_SQL = """
SELECT run_id, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE contains(value, 'Success')) AS BIGINT) AS n_success,
       CAST(count(*) FILTER (WHERE contains(value, 'Failure')) AS BIGINT) AS n_failure,
       CAST(count(*) FILTER (WHERE NOT contains(value, 'Success') AND NOT contains(value, 'Failure')) AS BIGINT) AS n_other
FROM output_lines GROUP BY run_id
"""

SCAN_TEXT_OUTPUT_SQL = f"""
SELECT value FROM output_lines WHERE regexp_extract(file_name, '^(.*)/[^/]*$', 1) = '{SCANNED_OUTPUT_DIR}'
"""

SCAN_TEXT_BY_FILE_SQL = f"""
SELECT file_name, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(*) FILTER (WHERE value = '') AS BIGINT) AS n_blank
FROM output_lines WHERE regexp_extract(file_name, '^(.*)/[^/]*$', 1) = '{SCANNED_OUTPUT_DIR}' GROUP BY file_name
"""
