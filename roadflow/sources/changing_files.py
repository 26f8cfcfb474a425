"""CSV files whose columns change over time, loaded into one typed table.

A file arrives as one row with its whole text.  Columns bind by header name,
and each gets the narrowest type that fits its values over all files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.plans.store import TableStore
from roadflow.session import cut_lineage

TABLE = "changing_files"
_FIELD = r',(?:"[^"]*+(?:""[^"]*+)*+"|[^,]*)'
_WHOLE = r"^-?(0|[1-9][0-9]*)$"  # a leading zero marks a code, which stays text
_DECIMAL = r"^-?(0|[1-9][0-9]*)\.[0-9]+$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line; a field in double quotes may hold commas and doubled quotes."""
    def plain(field: Column) -> Column:
        text = F.substr(field, F.lit(2))
        inner = F.substr(text, F.lit(2), F.length(text) - 2)
        return F.when(text.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(text)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(0)), plain)


def read_lines(files: DataFrame) -> DataFrame:
    """One row per data line of ``files`` (source_file, content), with ``values`` by column name; empty fields are NULL."""
    lines = F.split(F.regexp_replace("content", r"\r?\n\z", ""), r"\r?\n")
    whole = files.select("source_file", lines.alias("lines"))
    split = whole.select(
        "source_file", csv_fields(F.col("lines")[0]).alias("header"),
        F.explode(F.slice("lines", F.lit(2), F.size("lines"))).alias("line"))
    values = F.transform(csv_fields(F.col("line")), lambda x: F.nullif(x, F.lit("")))
    return split.select("source_file", F.map_from_arrays("header", values).alias("values"))


def column_profile(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per column of any header: its type, the files that have it, its values and its distinct texts."""
    first = F.regexp_extract("content", r"^[^\r\n]*", 0)
    headers = files.filter(first != "").select(F.explode(csv_fields(first)).alias("column_name"))
    headers = headers.groupBy("column_name").agg(F.count("*").alias("files"))
    texts = lines.select(F.explode("values").alias("column_name", "text")).filter(F.col("text").isNotNull())
    texts = texts.groupBy("column_name", "text").agg(F.count("*").alias("n"))
    text = F.col("text")
    long = text.rlike(_WHOLE) & text.try_cast("bigint").isNotNull()
    fits = {
        "int": long & text.try_cast("int").isNotNull(),
        "bigint": long,
        "double": long | text.rlike(_DECIMAL),
        "boolean": text.isin("true", "false"),
        "timestamp": text.rlike(_TIMESTAMP) & text.try_cast("timestamp_ntz").isNotNull(),
    }
    found = texts.groupBy("column_name").agg(
        F.sum("n").alias("filled"), F.count("*").alias("distinct"),
        F.coalesce(*[F.when(F.every(fit), F.lit(kind)) for kind, fit in fits.items()]).alias("kind"))
    return headers.join(found, "column_name", "left").select(
        "column_name", F.coalesce("kind", F.lit("string")).alias("data_type"), "files",
        F.coalesce("filled", F.lit(0)).alias("filled_values"), F.coalesce("distinct", F.lit(0)).alias("distinct_values"))


def load(store: TableStore, files: DataFrame, table: str = TABLE) -> DataFrame:
    """Write every line of all ``files`` to one stored table with typed columns; returns the column profile."""
    lines = cut_lineage(read_lines(files))
    profile = cut_lineage(column_profile(files, lines))
    # One entry per column name, however many files there are.
    kinds = {r["column_name"]: r["data_type"] for r in profile.select("column_name", "data_type").collect()}
    columns = [F.try_element_at("values", F.lit(n)).cast(kinds[n]).alias(n) for n in sorted(kinds)]
    store.write(table, lines.select("source_file", *columns))
    return profile
