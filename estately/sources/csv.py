"""Headered CSV import and export that keep text exactly as stored.

Values keep their leading and trailing spaces, quoted fields may hold commas,
quotes and newlines, NULL is an empty unquoted field and '' a quoted empty
string. Multi-line records make a file unsplittable, so an export writes parts
of a bounded number of records, and an import reads each of them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"

# Spark reads a quoted empty field as NULL when NULL is written as an empty
# field, so quoted empties are read as this private-use marker and turned
# back into '' in string columns.
_EMPTY_MARK = "\ue000\ue001"

#: Most records of an exported part, which one task reads as a whole.
PART_RECORDS = 200_000

_COMMON = {"header": True, "quote": '"', "escape": '"', "multiLine": True,
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
           "nullValue": "", "emptyValue": '""', "encoding": "UTF-8"}


def write_csv(df: DataFrame, uri: str, mode: str = "errorifexists",
              part_records: int = PART_RECORDS, compression: str = "none") -> None:
    """Write ``df`` as a folder of headered CSV parts of at most ``part_records`` records.

    With ``compression="gzip"`` an export takes a fraction of the room. Each part is read by one
    task anyway, so nothing is lost by it; ``read_csv`` knows compressed parts by their names.
    """
    opts = dict(_COMMON, compression=compression)
    opts.pop("multiLine")
    df.write.mode(mode).options(maxRecordsPerFile=part_records, **opts).csv(uri)


def read_csv(spark: SparkSession, uri: str, schema: T.StructType | None = None,
             quarantine: bool = False) -> DataFrame:
    """Read headered CSV with a declared schema, checking the header against its names.

    With ``quarantine`` the result has an extra ``_corrupt_record`` column,
    holding the raw text of records that did not parse (their fields NULL).
    Without a schema the types are inferred, which costs an extra pass over
    the data and lets one stray value change a whole column's type; declare
    the schema for anything recurring.
    """
    if schema is None:
        opts = dict(_COMMON)
        opts.update(inferSchema=True, emptyValue=_EMPTY_MARK)
        df = spark.read.options(**opts).csv(uri)
        strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        return df.withColumns({c: F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(
            F.col(c)) for c in strings})
    opts = dict(_COMMON)
    opts["emptyValue"] = _EMPTY_MARK
    opts["enforceSchema"] = False
    strings = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    if quarantine:
        schema = T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
        opts.update(mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_COLUMN)
    else:
        opts["mode"] = "FAILFAST"
    df = spark.read.schema(schema).options(**opts).csv(uri)
    return df.withColumns({c: F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c))
                           for c in strings})
