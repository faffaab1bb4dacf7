"""Readers for raw files: recorded response dumps and foreign tick CSVs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.sources.schemas import CAPTURES

STANDARD_TICK_TYPES = {
    "symbol": "string", "ts": "timestamp_ntz", "seq": "bigint", "price": "double", "size": "double",
    "received_at": "timestamp_ntz",
}


def read_capture_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """One row per chunk of a folder of response dumps.

    Each file ``<capture_id>.txt`` holds one capture's chunks, each followed by
    a newline. A file is read whole (one capture is one bounded response), so
    positions are exact; an empty trailing piece is not a chunk.
    """
    files = (spark.read.option("pathGlobFilter", "*.txt").text(folder, wholetext=True)
             .select(F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.txt$", 1).alias("capture_id"),
                     F.col("value")))
    pieces = files.select("capture_id", F.posexplode(F.split(F.col("value"), "\n", -1)).alias("seq", "chunk"),
                          F.size(F.split(F.col("value"), "\n", -1)).alias("_n"))
    keep = ~((F.col("seq") == F.col("_n") - 1) & (F.col("chunk") == ""))
    return pieces.where(keep).select("capture_id", F.col("seq").cast("long").alias("seq"), "chunk")


def as_captures(chunks: DataFrame) -> DataFrame:
    """Chunks in the captures schema; fields a dump does not hold are NULL."""
    cols = {f.name: f.dataType for f in CAPTURES.fields}
    return chunks.select(*[(F.col(c) if c in chunks.columns else F.lit(None)).cast(t).alias(c)
                           for c, t in cols.items()])


def read_tick_csv(spark: SparkSession, path: str, mapping: dict[str, str],
                  symbols: list[str] | None = None) -> DataFrame:
    """Ticks stored as CSV with a header and foreign column names, in the standard schema.

    ``mapping`` maps each standard column (symbol, ts, seq, price, size,
    received_at) to its CSV header; columns may stand in any order, with others
    among them. Every CSV column is read as text, so a
    field that does not parse to its type becomes NULL instead of failing
    the row. A symbol list becomes a filter on the raw column, which the CSV
    reader applies while parsing.
    """
    raw = _csv_as_text(spark, path)
    if symbols is not None:
        raw = raw.where(F.col(mapping["symbol"]).isin(*symbols))
    return raw.select(*[F.col(mapping[c]).try_cast(t).alias(c) for c, t in STANDARD_TICK_TYPES.items()])


def _csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """All columns of a CSV folder as text, named by the header; files whose header differs fail."""
    return spark.read.option("header", "true").option("enforceSchema", "false").csv(path)


def read_captures(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Recorded responses, one row per chunk, in the captures schema.

    ``format`` is ``parquet`` or ``json`` (rows with the captures columns) or
    ``text`` (a folder of ``<capture_id>.txt`` dumps, chunks one per line).
    """
    if format == "text":
        return as_captures(read_capture_dumps(spark, path))
    return spark.read.schema(CAPTURES).format(format).load(path)


def _standard(spark: SparkSession, path: str, format: str, types: dict, columns: dict | None,
              symbols: list[str] | None, symbol_col: str = "symbol") -> DataFrame:
    columns = columns or {c: c for c in types}
    if format == "csv":
        raw = _csv_as_text(spark, path)
    else:
        raw = spark.read.format(format).load(path)
    if symbols is not None:
        raw = raw.where(F.col(columns[symbol_col]).isin(*symbols))
    return raw.select(*[F.col(columns[c]).try_cast(t).alias(c) for c, t in types.items()])


def read_ticks(spark: SparkSession, path: str, format: str = "parquet", columns: dict | None = None,
               symbols: list[str] | None = None) -> DataFrame:
    """Stored ticks (Parquet, CSV or JSON) mapped onto the standard tick schema.

    ``columns`` maps standard names to the file's names; a symbol list is a
    filter on the raw column, which reaches the scan.
    """
    return _standard(spark, path, format, STANDARD_TICK_TYPES, columns, symbols)


BAR_TYPES = {"symbol": "string", "datetime": "timestamp_ntz", "open": "double", "high": "double",
             "low": "double", "close": "double", "volume": "double"}


def read_bars(spark: SparkSession, path: str, format: str = "parquet", columns: dict | None = None,
              symbols: list[str] | None = None) -> DataFrame:
    """Stored bars (Parquet, CSV or JSON) mapped onto the standard bar schema."""
    return _standard(spark, path, format, BAR_TYPES, columns, symbols)
