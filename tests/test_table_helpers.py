"""Table-level helpers on small rows built here."""

from pyspark.sql import types as T

from ledgerline.functions import tables as H


def test_coerce_date_columns_keeps_a_column_with_a_bad_value_as_text(spark):
    df = spark.createDataFrame(
        [("2024-01-01", "2024-02-01T10:00:00+03:00", "x"), ("bad", "2024-03-01", "y")],
        "report_date string, Month string, name string",
    )
    out = H.coerce_date_columns(df)
    types = {f.name: f.dataType for f in out.schema.fields}
    assert isinstance(types["report_date"], T.StringType)
    assert isinstance(types["Month"], T.TimestampNTZType)
    assert isinstance(H.coerce_date_columns(df, case_sensitive=True).schema["Month"].dataType, T.StringType)
