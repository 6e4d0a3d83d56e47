"""Trip export files handled as numbered text lines.

Trip exports are CSV files with a header line, but the files do not agree
on column order: about one in ten lists the ten rental columns in another
order, header and data alike.  Spark's CSV reader binds a schema to all
files by position (or takes the header of one file), so it cannot read such
a folder correctly.  Here every file is read as text lines numbered within
their file (``file_name``, ``line_no``, ``line``), each file's line 1 is
parsed as its header, and every data line is bound to the columns by that
header's names.

Everything is distributed:

* ``read_export_files`` numbers lines without ever putting a whole file in
  one task: Spark splits large files into blocks; a small checkpointed
  per-block index gives each block's first line number by a running sum
  (and each file's header), and each line adds its position inside the
  block.  The files are read once, into a table in the shared folder.
* Headers form a one-row-per-file table that is broadcast (after a size
  check) to every task, so binding lines to their header never shuffles
  the lines, whatever file holds most of them.
* Lines are parsed by Spark's own CSV parser and cells are checked by
  built-in expressions: no Python runs per line.

Parse rules: fields are separated by commas; double quotes enclose a field
holding commas (``""`` inside is a quote), and a quote within an unquoted
field is a character like any other.  An empty field, a missing trailing
field, or a cell that is not a valid value of its column's type gives NULL;
extra fields are ignored; strings are kept byte for byte, spaces included.
Empty lines are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotrip.schema import RENTAL_COLUMNS, RENTAL_SCHEMA
from velotrip.session import bounded_broadcast, ensure_checkpoint_dir, stored

# The standard header of the export files.
EXPECTED_HEADER = ",".join(RENTAL_COLUMNS)

# Value rules per column type: integers are optionally signed digits, other
# numbers may have a fraction and a power of ten; timestamps are exactly
# 'yyyy-MM-dd HH:mm:ss' and must name a real time.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# How the CSV parser reads a line; a line with more or fewer fields than
# asked for is given back whole under the last name.  The parser takes a buffer
# for every line; it reads on where a line is longer.
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "misfit", "inputBufferSize": "4096"}


# ------------------------------------------------------------------ files


@dataclass(frozen=True)
class ExportFiles:
    """Export files read as lines: every line numbered within its file,
    and each file's header (its line 1)."""

    lines: DataFrame
    headers: DataFrame


def read_export_files(spark: SparkSession, root: str, glob: str = "*.csv") -> ExportFiles:
    """Every export file under ``root`` as numbered lines plus headers.

    The files are read once: every line is written to the shared folder
    with its file block and its place in it.  How Spark cuts files into
    blocks depends on the cores it has at the moment, so everything after
    works on what that one reading found.  A small index has one row per
    block -- its line count, the id of its first line and that line's text.
    A block's first line number is the count of lines in the file's earlier
    blocks plus one, and block 0's first line is the file's header.  Lines
    are numbered by joining them with the index, broadcast when it is small
    enough.
    """
    raw = stored(
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .text(root)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
            F.col("value").alias("line"),
        ),
        "export-lines",
    )
    # Rows of one block are read in order by one task, so their ids are
    # consecutive.
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    ensure_checkpoint_dir(spark)
    index = (
        raw.groupBy("path", "block")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("pos").alias("first_pos"),
            F.min_by("line", "pos").alias("first_text"),
        )
        .withColumn("first_line", F.coalesce(F.sum("n").over(earlier), F.lit(0)) + F.lit(1))
        .drop("n")
        .checkpoint(eager=True)
    )

    # File paths come URL-encoded; the name is what follows the root folder.
    prefix = urlparse(root).path.rstrip("/") + "/"

    def relative(path: Column) -> Column:
        decoded = F.url_decode(path)
        return F.substr(decoded, F.instr(decoded, prefix) + F.lit(len(prefix)))

    lines = raw.join(bounded_broadcast(index.drop("first_text")), ["path", "block"]).select(
        relative(F.col("path")).alias("file_name"),
        (F.col("first_line") + F.col("pos") - F.col("first_pos")).cast("bigint").alias("line_no"),
        "line",
    )
    headers = index.where(F.col("block") == 0).select(
        relative(F.col("path")).alias("file_name"),
        F.lit(1).cast("bigint").alias("line_no"),
        F.col("first_text").alias("line"),
    )
    return ExportFiles(lines=lines, headers=headers)


def read_export_lines(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Every line of every export file under ``root`` as (``file_name``,
    ``line_no``, ``line``).

    ``file_name`` is the file's path relative to ``root``; ``line_no``
    counts from 1 within the file.  Large files are split into blocks read
    by different tasks; no file is ever read whole by one task.
    """
    return read_export_files(spark, root, glob).lines


# ------------------------------------------------------------ line fields


def parsed_line(line: Column, width: int) -> Column:
    """The fields ``f0`` to ``f<width - 1>`` of a CSV line, NULL where empty or
    missing, and ``misfit``, which is NULL if the line has just so many."""
    names = [f"f{i}" for i in range(width)]
    return F.from_csv(line, ", ".join(f"{name} string" for name in [*names, "misfit"]), _CSV_OPTIONS)


def _field_array(parsed: str, width: int) -> Column:
    return F.array(*(F.col(f"{parsed}.f{i}") for i in range(width)))


def headers(lines: DataFrame, header_lines: DataFrame | None = None) -> DataFrame:
    """One row per file: ``file_name``, ``header_line`` and ``names`` (the
    header's column names in order, up to the last that isn't empty).
    ``header_lines`` are the files' line 1 when already known (as from
    ``read_export_files``)."""
    source = header_lines if header_lines is not None else lines
    first = source.where(F.col("line_no") == 1)
    width = first.agg(F.max(F.size(F.split("line", ",")))).first()[0] or 1
    named = [F.when(F.col(f"header.f{i}").isNotNull(), i + 1).otherwise(0) for i in range(width)]
    names = F.transform(_field_array("header", width), lambda name: F.coalesce(name, F.lit("")))
    return first.withColumn("header", parsed_line(F.col("line"), width)).select(
        "file_name",
        F.col("line").alias("header_line"),
        F.slice(names, 1, F.greatest(*named, F.lit(0))).alias("names"),
    )


def _widest(named: DataFrame) -> int:
    """Columns of the widest header."""
    return max(1, named.agg(F.max(F.size("names"))).first()[0] or 1)


def header_positions(lines: DataFrame, header_lines: DataFrame | None = None) -> DataFrame:
    """One row per file with the 1-based position of each rental column in
    its header (0 when the header lacks it)."""
    return headers(lines, header_lines).select(
        "file_name",
        "header_line",
        "names",
        *[
            F.array_position(F.col("names"), name).cast("int").alias(f"_pos_{name}")
            for name in RENTAL_COLUMNS
        ],
    )


def _valid(cell: Column, data_type: str) -> Column:
    """Whether a non-empty cell is a valid value of ``data_type``."""
    if data_type in ("bigint", "int"):
        return cell.rlike(_INTEGER_TEXT) & cell.try_cast(data_type).isNotNull()
    if data_type == "double":
        return cell.rlike(_NUMBER_TEXT) & cell.try_cast("double").isNotNull()
    if data_type == "timestamp_ntz":
        return cell.rlike(_TIMESTAMP_TEXT) & cell.try_cast("timestamp_ntz").isNotNull()
    return F.lit(True)


def _typed(cell: Column, data_type: str) -> Column:
    """A cell converted to ``data_type``: NULL when empty or invalid."""
    present = cell.isNotNull() & (cell != "")
    if data_type == "string":
        return F.when(present, cell)
    return F.when(present & _valid(cell, data_type), cell.try_cast(data_type))


def bound_lines(lines: DataFrame, header_lines: DataFrame | None = None) -> DataFrame:
    """Non-empty data lines with their fields bound to the rental columns by
    their file's header.

    Columns: ``file_name``, ``line_no``, ``line``, ``complete`` (whether the
    line has one field for each rental column), and one raw text cell
    ``_raw_<column>`` per rental column.
    """
    positions = header_positions(lines, header_lines)
    width = max(_widest(positions), len(RENTAL_COLUMNS))
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    joined = data.join(bounded_broadcast(positions.drop("header_line", "names")), "file_name")
    parsed = joined.withColumn("_row", parsed_line(F.col("line"), width)).withColumn("_fields", _field_array("_row", width))
    exact = F.col("_row") if width == len(RENTAL_COLUMNS) else parsed_line(F.col("line"), len(RENTAL_COLUMNS))
    cells = [
        F.when(F.col(f"_pos_{name}") > 0, F.get(F.col("_fields"), F.col(f"_pos_{name}") - 1)).alias(
            f"_raw_{name}"
        )
        for name in RENTAL_COLUMNS
    ]
    return parsed.select("file_name", "line_no", "line", exact["misfit"].isNull().alias("complete"), *cells)


def typed_rentals(bound: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ten typed rental columns from bound lines (plus ``keep``)."""
    types = {f.name: f.dataType.simpleString() for f in RENTAL_SCHEMA.fields}
    return bound.select(
        *keep,
        *[_typed(F.col(f"_raw_{name}"), types[name]).alias(name) for name in RENTAL_COLUMNS],
    )


def parse_export_lines(lines: DataFrame, header_lines: DataFrame | None = None) -> DataFrame:
    """Rentals from export lines: one row per non-empty data line, repeated
    lines kept, the ten typed columns in standard order."""
    return typed_rentals(bound_lines(lines, header_lines))


def with_fault(bound: DataFrame) -> DataFrame:
    """Bound lines with ``reason``: 'field_count' when the line does not
    have exactly ten fields, else 'bad_value' when a non-empty cell is not
    a valid value of its column's type, else NULL."""
    types = {f.name: f.dataType.simpleString() for f in RENTAL_SCHEMA.fields}
    bad_cells = [
        F.col(f"_raw_{name}").isNotNull()
        & (F.col(f"_raw_{name}") != "")
        & ~_valid(F.col(f"_raw_{name}"), types[name])
        for name in RENTAL_COLUMNS
    ]
    any_bad = bad_cells[0]
    for cond in bad_cells[1:]:
        any_bad = any_bad | cond
    reason = (
        F.when(~F.col("complete"), F.lit("field_count"))
        .when(any_bad, F.lit("bad_value"))
    )
    return bound.withColumn("reason", reason)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines that do not parse as a complete rental: ``file_name``,
    ``line_no``, the line unchanged and ``reason``."""
    return (
        with_fault(bound_lines(lines))
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line", "reason")
    )


def well_formed_rentals(lines: DataFrame) -> DataFrame:
    """Typed rentals from the data lines that are not malformed."""
    return typed_rentals(with_fault(bound_lines(lines)).where(F.col("reason").isNull()))


# Schema of the table written by ``quarantine``.
LOAD_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
    + list(RENTAL_SCHEMA.fields)
    + [T.StructField("outcome", T.StringType())]
)


def quarantine(lines: DataFrame, uri: str, mode: str = "errorifexists", required: tuple[str, ...] = ()) -> None:
    """Load export lines in one pass, quarantining the malformed ones.

    Every non-empty data line is written once to the Parquet table at
    ``uri``, partitioned by ``outcome``: 'malformed' rows keep the line
    unchanged with its ``reason``; 'loaded' rows hold the ten typed rental
    columns.  Both keep ``file_name`` and ``line_no``, so every loaded
    rental can be traced to its line.  Lines in which one of the ``required``
    columns is empty are malformed too ('missing_value').  One scan, one write: nothing is
    cached, and a lost executor recomputes only its own lines.  Read the
    sides back with ``read_malformed`` and ``read_loaded``.
    """
    faults = with_fault(bound_lines(lines))
    for name in required:
        empty = F.when(F.coalesce(F.col(f"_raw_{name}"), F.lit("")) == "", F.lit("missing_value"))
        faults = faults.withColumn("reason", F.coalesce("reason", empty))
    good = F.col("reason").isNull()
    typed = typed_rentals(faults, keep=("file_name", "line_no", "line", "reason"))
    typed.select(
        "file_name",
        "line_no",
        F.when(~good, F.col("line")).alias("line"),
        "reason",
        *[F.when(good, F.col(name)).alias(name) for name in RENTAL_COLUMNS],
        F.when(good, F.lit("loaded")).otherwise(F.lit("malformed")).alias("outcome"),
    ).write.mode(mode).partitionBy("outcome").parquet(uri)


def read_malformed(spark: SparkSession, uri: str) -> DataFrame:
    """The quarantined lines of a table written by ``quarantine``."""
    table = spark.read.schema(LOAD_SCHEMA).parquet(uri)
    return table.where(F.col("outcome") == "malformed").select("file_name", "line_no", "line", "reason")


def read_loaded(spark: SparkSession, uri: str) -> DataFrame:
    """The typed rentals of a table written by ``quarantine``."""
    table = spark.read.schema(LOAD_SCHEMA).parquet(uri)
    return table.where(F.col("outcome") == "loaded").select(*RENTAL_COLUMNS)


# ----------------------------------------------------------- file checks


def header_check(lines: DataFrame) -> DataFrame:
    """One row per file: ``status`` 'ok' when the header is exactly the
    standard one, 'reordered' when it names the same ten columns in another
    order, 'mismatch' otherwise; ``data_lines``, its non-empty lines after
    line 1."""
    expected_sorted = F.array_sort(F.array(*[F.lit(c) for c in RENTAL_COLUMNS]))
    status = (
        F.when(F.col("header_line") == F.lit(EXPECTED_HEADER), F.lit("ok"))
        .when(F.array_sort(F.col("names")) == expected_sorted, F.lit("reordered"))
        .otherwise(F.lit("mismatch"))
    )
    counts = lines.groupBy("file_name").agg(
        F.sum(F.when((F.col("line_no") > 1) & (F.col("line") != ""), 1).otherwise(0))
        .cast("bigint")
        .alias("data_lines")
    )
    head = headers(lines).select("file_name", status.alias("status"))
    return head.join(counts, "file_name").select("file_name", "status", "data_lines")


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Per file and header column: the type its cells share.

    ``data_type`` is 'int' when every non-empty cell of the column is a
    32-bit integer, else 'bigint' when all are 64-bit integers, else
    'double' when all are numbers, else 'timestamp' when all are
    'yyyy-MM-dd HH:mm:ss', else 'string' (also when the column has no
    non-empty cell, as in a header-only file).  One pass: each task reduces
    its cells to one row of flags per (file, column) before the exchange.
    """
    head = headers(lines)
    columns = head.select("file_name", F.posexplode("names").alias("idx", "column_name"))
    width = _widest(head)
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    cells = (
        data.select("file_name", parsed_line(F.col("line"), width).alias("_row"))
        .select("file_name", F.posexplode(_field_array("_row", width)).alias("idx", "cell"))
        .where(F.col("cell") != "")
    )
    cell = F.col("cell")
    flags = cells.groupBy("file_name", "idx").agg(
        F.bool_and(_valid(cell, "int")).alias("all_int"),
        F.bool_and(_valid(cell, "bigint")).alias("all_bigint"),
        F.bool_and(_valid(cell, "double")).alias("all_double"),
        F.bool_and(_valid(cell, "timestamp_ntz")).alias("all_timestamp"),
    )
    data_type = (
        F.when(F.col("all_int"), F.lit("int"))
        .when(F.col("all_bigint"), F.lit("bigint"))
        .when(F.col("all_double"), F.lit("double"))
        .when(F.col("all_timestamp"), F.lit("timestamp"))
        .otherwise(F.lit("string"))
    )
    return columns.join(flags, ["file_name", "idx"], "left").select(
        "file_name",
        (F.col("idx") + 1).cast("int").alias("ordinal"),
        "column_name",
        data_type.alias("data_type"),
        F.lit(True).alias("nullable"),
    )
