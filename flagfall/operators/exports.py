"""Parse CSV trip exports in which each file has its own header.

Spark's CSV reader applies one column order to all files and accepts many number and timestamp
formats. This parser resolves each file's columns by name and accepts only one format per type.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    expr,
    get,
    lit,
    lower,
    posexplode,
    replace,
    size,
    split,
    transform,
    trim,
    when,
)

from flagfall import schema
from flagfall.functions.reuse import pushdown_barrier

LINE_KEY: schema.Schema = {"export_id": "bigint", "line_no": "int"}
PARSED_TRIP_SCHEMA: schema.Schema = {**LINE_KEY, **schema.TRIP_SCHEMA}
REJECTED_LINE_SCHEMA: schema.Schema = {
    **LINE_KEY,
    "reason": "string",
    "column_name": "string",
    "line_text": "string",
}

# The only accepted format for each data type.
TYPE_PATTERNS = {
    "int": r"-?[0-9]+(\.0+)?",
    "bigint": r"-?[0-9]+(\.0+)?",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}
# Case-insensitive literals treated as null in numeric columns.
NON_FINITE_LITERALS = ("nan", "inf", "-inf")


def read_export_lines(exports: DataFrame) -> DataFrame:
    """Parse each data line into typed columns, setting ``reason`` and ``column_name`` if it is malformed.

    The reason is the first that applies of 'missing_column', 'field_count' and 'bad_value'.
    """
    text_exprs = (
        f"get(texts, {index}) AS {name}_text"
        for index, name in enumerate(schema.TRIP_SCHEMA)
    )
    bad_columns_sql = ", ".join(
        f"if({_is_unparseable_sql(name)}, '{name}', NULL)"
        for name in schema.TRIP_SCHEMA
    )
    reason = (
        when(col("missing_column").isNotNull(), "missing_column")
        .when(col("miscounted"), "field_count")
        .when(col("bad_column").isNotNull(), "bad_value")
    )
    return (
        _extract_data_lines(exports)
        .withColumn("fields", split("line_text", ","))
        .withColumn(
            "texts",
            transform("positions", lambda position: trim(get("fields", position))),
        )
        .selectExpr(
            *LINE_KEY,
            "line_text",
            "missing_column",
            "size(fields) != width AS miscounted",
            *text_exprs,
        )
        .selectExpr(
            "*", *(f"{_parse_value_sql(name)} AS {name}" for name in schema.TRIP_SCHEMA)
        )
        .withColumn(
            "bad_column", expr(f"if(miscounted, NULL, coalesce({bad_columns_sql}))")
        )
        .select(
            *PARSED_TRIP_SCHEMA,
            pushdown_barrier(
                reason.alias("reason"),
                coalesce("missing_column", "bad_column").alias("column_name"),
            ),
            "line_text",
        )
    )


def accepted_trips(lines: DataFrame) -> DataFrame:
    """Return the trips that ``read_export_lines`` parsed successfully. They may still fail quality rules."""
    return lines.where(col("reason").isNull()).select(*PARSED_TRIP_SCHEMA)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines from ``read_export_lines``, with their original text."""
    return lines.where(col("reason").isNotNull()).select(*REJECTED_LINE_SCHEMA)


def _extract_data_lines(exports: DataFrame) -> DataFrame:
    """Return the non-empty lines that differ from their header, with each trip column's position in that header."""
    header_names = transform(split("header", ","), lambda name: lower(trim(name)))
    required_cols = lit(
        [name for name in schema.TRIP_SCHEMA if name not in schema.COLUMN_DEFAULTS]
    )
    positions = transform(
        lit(list(schema.TRIP_SCHEMA)),
        lambda name: (array_position("names", name) - 1).cast("int"),
    )
    files = (
        exports.select(
            "export_id",
            split(replace("body", lit("\r\n"), lit("\n")), "\n").alias("lines"),
        )
        .withColumn("header", get("lines", 0))
        .withColumn("names", header_names)
        .withColumns({"width": size("names"), "positions": positions})
        .withColumn("missing_column", get(array_except(required_cols, "names"), 0))
    )
    return (
        files.select("*", posexplode("lines").alias("line_index", "line_text"))
        .where("line_text NOT IN ('', header)")
        .selectExpr(
            "export_id",
            "line_index + 1 AS line_no",
            "line_text",
            "width",
            "positions",
            "missing_column",
        )
        # Parsing values costs far more than splitting lines, so spread large files across all tasks first.
        .repartition(*LINE_KEY)
    )


def _parse_value_sql(name: str) -> str:
    """Build SQL that parses a trip column's text, yielding null if it is empty, malformed or out of range."""
    text_col = f"{name}_text"
    dtype = schema.TRIP_SCHEMA[name]
    if dtype == "string":
        return f"nullif({text_col}, '')"
    cast_input = (
        f"substring_index({text_col}, '.', 1)"
        if dtype in schema.INTEGER_TYPES
        else text_col
    )
    return rf"if({text_col} RLIKE r'\A{TYPE_PATTERNS[dtype]}\z', try_cast({cast_input} AS {dtype}), NULL)"


def _is_unparseable_sql(name: str) -> str:
    """Build a SQL predicate that is true if a trip column parsed to null but its text is not a null marker."""
    null_markers = (
        ("", *NON_FINITE_LITERALS) if name in schema.NUMERIC_COLUMNS else ("",)
    )
    return f"{name} IS NULL AND lower({name}_text) NOT IN ({', '.join(map(repr, null_markers))})"
