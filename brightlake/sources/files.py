"""Landing-folder files read into bronze by a fixed schema, malformed records kept.

JSON-lines and CSV files are read in Spark's permissive mode: a record that
does not fit the schema keeps its raw text in the corrupt-record column and
has its typed fields null, so nothing is dropped.  Each row carries the path
of its file (from the file-source ``_metadata`` column) and the id of the
load that brought it.  Parquet files are read as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT = "corrupt_record"


def ingest_files(spark: SparkSession, path: str, fmt: str, schema: StructType, batch_id: str,
                 corrupt: str = CORRUPT, options: dict[str, str] | None = None) -> DataFrame:
    """Rows of the ``fmt`` files under ``path`` typed by ``schema``, with ``source_file`` and ``batch_id``.

    ``fmt`` is ``json`` (one object per line), ``csv`` (with a header line,
    double-quote quoting and doubled quotes inside quoted fields) or
    ``parquet``.  For text formats ``corrupt`` holds the raw text of records
    that did not parse, null otherwise.
    """
    reader = spark.read.format(fmt).option("recursiveFileLookup", "true")
    if fmt in ("json", "csv"):
        full = StructType([*schema.fields, StructField(corrupt, StringType(), True)])
        reader = reader.schema(full).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt)
        if fmt == "csv":
            reader = reader.option("header", "true").option("quote", '"').option("escape", '"')
    elif fmt != "parquet":
        raise ValueError(f"unsupported format {fmt!r}; expected json, csv or parquet")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load(path)
    return df.select("*", F.col("_metadata.file_path").alias("source_file"), F.lit(batch_id).alias("batch_id"))
