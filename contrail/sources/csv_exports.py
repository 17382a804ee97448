"""Parsing of exported CSV files held as text (one file per row), and CSV file reading.

A body is parsed with Spark SQL regular expressions, so parsing runs in the
JVM inside the scan's task. RFC 4180 quoting: quoted fields may hold
commas, doubled quotes and line breaks; records end at LF or CRLF; a
leading byte-order mark and empty lines are ignored; the first record is
the header; empty fields are null and other values are kept verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.tables import TWEET_COLUMNS, TWEET_SCHEMA

# One CSV field: a quoted field ("" is an escaped quote) or an unquoted run without comma or line break.
# Written as an unrolled loop with possessive quantifiers, so long fields do not recurse in the regex engine.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'
# A carriage return ends a record only together with a line feed; alone it belongs to its field.
_FIELD = f'(?:{_QUOTED}|[^,\\r\\n]*+(?:\\r(?!\\n)[^,\\r\\n]*+)*+)'
# One record: fields separated by commas, ending at a line break or the end of the text.
RECORD_PATTERN = f"{_FIELD}(?:,{_FIELD})*(?=\\r\\n|\\n|\\z)"
# One field of a record with a comma appended: quoted first, otherwise anything up to the comma.
FIELD_PATTERN = f'({_QUOTED}|[^,]*+),'

NUMERIC_FIELDS = ("airline_sentiment_confidence", "negativereason_confidence")
INTEGER_FIELDS = ("retweet_count",)


def records(body: str | Column) -> Column:
    """The non-empty records of a CSV text, header included, in file order."""
    b = F.col(body) if isinstance(body, str) else body
    b = F.regexp_replace(b, "^\\x{FEFF}", "")
    return F.filter(F.regexp_extract_all(b, F.lit(RECORD_PATTERN), 0), lambda r: r != F.lit(""))


def fields(record: str | Column) -> Column:
    """The fields of one record, unquoted; empty fields are null."""
    r = F.col(record) if isinstance(record, str) else record
    raw = F.regexp_extract_all(F.concat(r, F.lit(",")), F.lit(FIELD_PATTERN), 1)

    def unquote(f):
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
        v = F.when(quoted, inner).otherwise(f)
        return F.when(v == F.lit(""), F.lit(None).cast("string")).otherwise(v)

    return F.transform(raw, unquote)


def parse_exports(exports: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per record of every file: ``export_id``, ``file_name``, ``record_no``, ``raw``, ``fields``.

    ``record_no`` counts non-empty records after the header from 1.
    """
    recs = exports.select("export_id", "file_name", F.posexplode(records(body_col)).alias("pos", "raw"))
    recs = recs.filter(F.col("pos") > 0).withColumn("record_no", F.col("pos").cast("int"))
    return recs.select("export_id", "file_name", "record_no", "raw", fields("raw").alias("fields"))


def _int_text(c: Column) -> Column:
    return c.rlike("^[+-]?[0-9]+$")


def check_records(parsed: DataFrame, columns=TWEET_COLUMNS) -> DataFrame:
    """Validate parsed records and type the good ones.

    ``reason`` is the first failing check: 'field_count' (not exactly as many
    fields as columns), 'tweet_id' (not a 64-bit integer) or 'number' (a
    confidence that is not a number or a retweet count that is not an
    integer). Good records get all columns with the tweets table's types.
    """
    n = len(columns)
    f = F.col("fields")
    pos = {c: i for i, c in enumerate(columns)}

    def field(name: str) -> Column:
        # Null, never an error, when a short record lacks the field.
        return F.try_element_at(f, F.lit(pos[name] + 1))

    tid = field("tweet_id")
    tid_ok = tid.isNotNull() & _int_text(tid) & tid.try_cast("bigint").isNotNull()
    num_ok = F.lit(True)
    for c in NUMERIC_FIELDS:
        v = field(c)
        num_ok = num_ok & (v.isNull() | v.try_cast("double").isNotNull())
    for c in INTEGER_FIELDS:
        v = field(c)
        num_ok = num_ok & (v.isNull() | (_int_text(v) & v.try_cast("int").isNotNull()))
    reason = (
        F.when(F.size(f) != F.lit(n), F.lit("field_count"))
        .when(~tid_ok, F.lit("tweet_id"))
        .when(~num_ok, F.lit("number"))
    )
    out = parsed.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("bad"))
    )
    good = F.col("status") == "ok"
    typed = [
        F.when(good, field(fld.name).try_cast(fld.dataType) if fld.dataType.typeName() != "string"
               else field(fld.name)).alias(fld.name)
        for fld in TWEET_SCHEMA.fields
    ]
    return out.select("export_id", "file_name", "record_no", "raw", "status", "reason", *typed)


def read_csv_posts(spark: SparkSession, path: str, multi_line: bool = True, schema=None, delimiter: str = ",") -> DataFrame:
    """Read delimited post exports with a header, without a schema-inference pass.

    ``multi_line`` keeps quoted line breaks inside a field (such files are
    not split across tasks); ``escape='"'`` reads doubled quotes; padding
    spaces are kept. Columns are strings unless ``schema`` (e.g.
    ``TWEET_SCHEMA``) declares their types.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path, header=True, inferSchema=False, multiLine=multi_line, sep=delimiter, escape='"',
                      ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
