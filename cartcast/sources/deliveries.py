"""Parsing and validation of incremental CSV deliveries with new records and corrections.

The input DataFrame has one row per file: ``file_id``, ``file_kind``, ``exported_at`` and the full
``csv_text``. Everything here except :func:`get_latest_records` also supports streaming input.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from cartcast.functions.csv_text import (
    extract_header_line,
    split_fields,
    split_lines,
    cast_field,
)
from cartcast.operators.relational import LINE_KEY, first_per_group, with_computed
from cartcast.sources import schemas

ORIGIN_COLUMNS = schemas.RECORD_ORIGIN.names


class RecordLayout(NamedTuple):
    """The schema, key columns and nullable columns of one file kind."""

    schema: StructType
    key: list[str]
    optional: tuple[str, ...] = ()


LAYOUTS = {
    "orders": RecordLayout(schemas.ORDERS, ["order_id"], ("days_since_prior_order",)),
    "order_lines": RecordLayout(schemas.ORDER_LINES, LINE_KEY),
    "products": RecordLayout(
        schemas.PRODUCTS, ["product_id"], ("product_name", "aisle_id", "department_id")
    ),
}


def _by_kind(build_expr: Callable[[RecordLayout], Column]) -> Column:
    """Select the expression for the layout of the row's ``file_kind``, or null if it is unknown."""
    kind = col("file_kind")
    return coalesce(
        *(when(kind == name, build_expr(LAYOUTS[name])) for name in LAYOUTS)
    )


def _split_raw_records(files: DataFrame) -> DataFrame:
    """Explode files into non-empty data lines, with their fields in layout order as ``texts``.

    Lines are repartitioned before they are split into fields, so that a very large file is not
    parsed by a single task.
    """
    column_names = _by_kind(lambda layout: lit(layout.schema.names))
    with_header = with_computed(
        files, header=split_fields(extract_header_line(col("csv_text")))
    )
    with_positions = with_computed(
        with_header,
        width=size("header"),
        places=transform(
            column_names, lambda name: array_position("header", name).cast("int") - 1
        ),
    )
    lines = (
        with_positions.select(
            "*", posexplode(split_lines(col("csv_text"))).alias("offset", "raw_text")
        )
        .filter((col("offset") > 0) & (col("raw_text") != ""))
        .withColumn("line_no", col("offset") + 1)
        .select(*ORIGIN_COLUMNS, "file_kind", "width", "places", "raw_text")
        .repartition("file_id", "line_no")
    )
    with_fields = with_computed(lines, fields=split_fields(col("raw_text")))
    ordered_fields = transform("places", lambda index: get("fields", index))
    return with_computed(
        with_fields, texts=when(size("fields") == col("width"), ordered_fields)
    )


def _typed_columns(layout: RecordLayout) -> dict[str, Column]:
    return {
        field.name: cast_field(get("texts", index), field.dataType)
        for index, field in enumerate(layout.schema)
    }


def _is_accepted(layout: RecordLayout, typed_columns: Mapping[str, Column]) -> Column:
    is_accepted = lit(True)
    for index, name in enumerate(layout.schema.names):
        is_empty_optional = (
            get("texts", index).eqNullSafe("") if name in layout.optional else False
        )
        is_accepted &= typed_columns[name].isNotNull() | is_empty_optional
    return is_accepted


def parse_records(files: DataFrame, kind: str) -> DataFrame:
    """Parse files of one kind into records with origin, raw text, typed values and ``accepted``.

    Columns are resolved by the first exact match in each file's header, and nothing is trimmed. A
    record is rejected if its quoting is malformed, its field count differs from the header's, the
    header lacks a column, a required field is empty, or a number has non-digits or overflows its
    type.
    """
    layout = LAYOUTS[kind]
    typed_records = with_computed(
        _split_raw_records(files.filter(col("file_kind") == kind)),
        **_typed_columns(layout)
    )
    is_accepted = _is_accepted(
        layout, {name: col(name) for name in layout.schema.names}
    )
    return typed_records.select(
        *ORIGIN_COLUMNS, "raw_text", *layout.schema.names, is_accepted.alias("accepted")
    )


def accepted_schema(kind: str) -> StructType:
    """Return the output schema of :func:`accepted_records` for one file kind."""
    return StructType([*schemas.RECORD_ORIGIN, *LAYOUTS[kind].schema])


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records, with their origin columns and typed values."""
    return parsed.filter("accepted").drop("accepted", "raw_text")


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the malformed records, with the quarantine columns needed to locate and fix them."""
    return parsed.filter(~col("accepted")).select(*schemas.QUARANTINE.names)


def get_latest_records(records: DataFrame, kind: str) -> DataFrame:
    """Deduplicate by key, preferring the latest export, then the highest file ID and line."""
    return first_per_group(
        records, LAYOUTS[kind].key, [desc(column) for column in ORIGIN_COLUMNS]
    )


def build_load_audit(files: DataFrame) -> DataFrame:
    """Count total, accepted and rejected records per file. Unknown kinds have none accepted."""
    is_accepted = _by_kind(
        lambda layout: _is_accepted(layout, _typed_columns(layout))
    ).eqNullSafe(True)
    validated_records = with_computed(_split_raw_records(files), accepted=is_accepted)
    is_rejected = ~col("accepted")
    counts = validated_records.groupBy("file_id").agg(
        count("*").alias("record_count"),
        count_if("accepted").alias("accepted"),
        count_if(is_rejected).alias("rejected"),
        F.min(when(is_rejected, col("line_no"))).alias("first_rejected_line"),
    )
    return (
        files.select("file_id", "file_kind")
        .join(counts, "file_id", "left")
        .fillna(0, ["record_count", "accepted", "rejected"])
    )
