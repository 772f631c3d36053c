"""Builders for small test inputs. All sales and addresses are synthetic."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from deedbook import schema
from deedbook.sources.tables import TABLE_SCHEMAS, table_path

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "BOOLEAN": pa.bool_(),
}
_DEFAULT_SALE = {
    "tran_uid": "{T}",
    "price": 100_000,
    "date_tran": "2020-01-01 00:00",
    "postcode": "B1 1AA",
    "ptype": "T",
    "old_new": "N",
    "duration": "F",
    "paon": "7",
    "saon": "",
    "street": "ELM ROAD",
    "locality": "",
    "town_city": "BIRMINGHAM",
    "district": "BIRMINGHAM",
    "county": "WEST MIDLANDS",
    "ppd_cat": "A",
    "record_stat": "A",
}


def sale(**overrides) -> dict:
    return {**_DEFAULT_SALE, **overrides}


def quoted(value) -> str:
    return '"' + str(value).replace('"', '""') + '"'


def line(**overrides) -> str:
    """Build a CSV extract line with every field quoted."""
    values = sale(**overrides)
    return ",".join(quoted(values[name]) for name in schema.SALE_FIELDS)


def make_arrow_table(rows, ddl_schema: str) -> pa.Table:
    """Build a table from dicts or tuples; a dict's `seq` and `doc_id` default to its row number."""
    fields = [column.split() for column in ddl_schema.split(", ")]
    names = [name for name, _ in fields]
    records = [
        (
            {"seq": n, "doc_id": n, **row}
            if isinstance(row, dict)
            else dict(zip(names, row))
        )
        for n, row in enumerate(rows, start=1)
    ]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark, rows, ddl_schema: str):
    return spark.createDataFrame(make_arrow_table(rows, ddl_schema))


def lines(spark, *raw_lines: str):
    return frame(spark, enumerate(raw_lines, start=1), schema.LINES_SCHEMA)


def make_monthly_rows(lines_by_month: dict[int, list[str]]) -> list[dict]:
    """Build `monthly_lines` rows from raw lines keyed by month number in 2023."""
    return [
        {"file_month": date(2023, month, 1), "raw_line": raw_line}
        for month, raw_lines in lines_by_month.items()
        for raw_line in raw_lines
    ]


def monthly_lines(spark, lines_by_month: dict[int, list[str]]):
    return frame(spark, make_monthly_rows(lines_by_month), schema.MONTHLY_LINES_SCHEMA)


def write_tables(folder, **rows_by_table) -> str:
    """Write all input tables to `folder` as Parquet; unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, ddl_schema in TABLE_SCHEMAS.items():
        table = make_arrow_table(rows_by_table.get(name, []), ddl_schema)
        pq.write_table(table, table_path(folder, name))
    return str(folder)


def read_table_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(folder, table_name)).to_pylist()
