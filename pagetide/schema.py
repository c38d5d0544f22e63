"""Schemas of the page-view tables."""

from pyspark.sql import types as T

TIME_PARTS = ["year", "month", "day", "hour"]

# The four fields of a dump line, in file order.
DUMP_SCHEMA = T.StructType(
    [
        T.StructField("project_name", T.StringType()),
        T.StructField("page_name", T.StringType()),
        T.StructField("n_views", T.LongType()),
        T.StructField("n_bytes", T.LongType()),
    ]
)

# The loaded fact table: dump fields plus zero-padded time strings taken from the file name.
FACT_SCHEMA = T.StructType(
    DUMP_SCHEMA.fields + [T.StructField(name, T.StringType()) for name in TIME_PARTS]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# Raw lines of delivered dump files, as a reader of the landing folders sees them.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

POINT_SCHEMA = T.StructType(
    [
        T.StructField("page_name", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("n_views", T.LongType()),
    ]
)
