"""Builders for small test inputs. All labs, accounts and malformed files are synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import BRONZE, EXTRACT, EXTRACT_FIELDS, Schema
from tallyhouse.sources.inputs import INPUT_SCHEMAS

HEADERS = [field.header for field in EXTRACT_FIELDS]
BASE_DELIVERY_TIME = datetime(2026, 4, 1, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def make_bronze_row(**overrides: object) -> dict:
    """Build a valid bronze row, with optional overrides or extra columns."""
    defaults = {
        "entity": "OSLO",
        "report_month": "March 2026",
        "item_path": "/Floor/Yield",
        "report_name": "Yield",
        "user_name": "NORTH\\ada",
        "user_exec_count": 2,
        "nb_executions": 10,
        "avg_total_duration_sec": 1.5,
        "max_total_duration_sec": 4.0,
        "p95_total_duration_sec": 3.0,
        "avg_data_retrieval_sec": 1.0,
        "avg_processing_sec": 0.25,
        "avg_rendering_sec": 0.25,
        "avg_row_count": 100,
        "avg_byte_count": 5000,
        "source_lab": "OSLO",
        "source_month": "March",
    }
    return defaults | overrides


def make_resend_row(
    delivery_id: int, line_no: int, hours: int = 0, **overrides: object
) -> dict:
    """Build a row of a re-sent file delivered `hours` hours after `BASE_DELIVERY_TIME`."""
    return make_bronze_row(
        delivery_id=delivery_id,
        line_no=line_no,
        delivered_at=BASE_DELIVERY_TIME + timedelta(hours=hours),
        **overrides,
    )


def make_arrow_table(
    rows: Iterable[Mapping | Sequence], schema: Schema = BRONZE
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in schema.items()}
        ),
    )


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: Schema = BRONZE
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_csv_text(records: Iterable[Sequence], **dialect: object) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def make_extract_text(*rows: Mapping) -> str:
    """Serialize bronze rows as a well-formed CSV extract."""
    return make_csv_text([HEADERS, *([row[name] for name in EXTRACT] for row in rows)])


def to_quoted_tsv(text: str) -> str:
    """Convert CSV text to the faulty export's format: tab-delimited, with every line in double quotes."""
    return make_csv_text(
        (["\t".join(fields)] for fields in csv.reader(io.StringIO(text))),
        quoting=csv.QUOTE_ALL,
    )


def write_files(base_dir: Path, files: Mapping[str, str | bytes]) -> str:
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(base_dir)


def list_data_files(data_dir: Path) -> set[str]:
    """List Parquet files recursively. Spark never reuses a file name, so the same name means an unchanged file."""
    return {str(path.relative_to(data_dir)) for path in data_dir.rglob("*.parquet")}


def write_inputs(data_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_edge_case_inputs(data_dir: Path, seed: int = 7) -> str:
    """Write input tables sampled from a few edge-case values, so nulls, duplicates and ties are common."""
    rng = random.Random(seed)
    folders = ["03", "May 100%41", "[old],{x}", "k=v"]
    stats = _make_edge_case_rows(rng, 1500, [*folders, "unlisted", ""])
    resends = [
        row
        | {
            "delivery_id": delivery_id,
            "line_no": line_no,
            "delivered_at": delivered_at,
            "source_lab": lab,
        }
        for delivery_id in range(12)
        for delivered_at, lab in [
            (
                BASE_DELIVERY_TIME + timedelta(hours=rng.choice([0, 0, 12, 37])),
                rng.choice(["OSLO", "NEW"]),
            )
        ]
        for line_no, row in enumerate(
            _make_edge_case_rows(rng, 15, [rng.choice(["03", "k=v", "fresh", ""])]), 1
        )
    ]
    file_names = [
        "oslo.csv",
        "Use -Rome.csv",
        "a+b 5% - é .csv",
        "x.csv.csv",
        "LIMA.CSV",
        "oslo.xlsx",
        "n.txt",
        "-.csv",
    ]
    file_locations = [
        (folder_name, file_name)
        for folder_name in [*folders, "unlisted"]
        for file_name in file_names
    ]
    return write_inputs(
        data_dir,
        exec_stats=stats + rng.sample(stats, 150),
        exec_reload=_make_edge_case_rows(rng, 200, ["03", "fresh"]),
        exec_resends=resends + rng.sample(resends, 30),
        extract_files=[
            (
                file_id,
                *location,
                BASE_DELIVERY_TIME + timedelta(hours=rng.randrange(9)),
                _make_edge_case_text(rng, file_id),
            )
            for file_id, location in enumerate(file_locations)
        ],
        month_folders=[
            *zip(
                folders,
                [
                    date(2025, 12, 1),
                    date(2026, 5, 1),
                    date(2026, 5, 1),
                    date(2026, 1, 20),
                ],
            ),
            ("empty", date(2026, 3, 1)),
        ],
        lab_roster=[
            ("OSLO", "OSLO", None),
            ("ROME", "R", date(2026, 1, 31)),
            ("Łódź", None, date(2027, 1, 1)),
        ],
        dashboard_filters=[
            (1, None, None, None),
            (2, [], [], []),
            (3, ["OSLO", "OSLO", None, ""], None, []),
            (4, [None], None, None),
            (5, ["ROME", "OSLO"], ["Yield", "Scrap", None], ["ada", "", "user3"]),
            (6, None, ["Yield", "nowhere"], None),
            (7, None, [None], ["ada"]),
        ],
    )


def _make_edge_case_rows(
    rng: random.Random, count: int, folders: Sequence[str]
) -> list[dict]:
    labs = ["OSLO", "OSLO", "oslo", "OSLO ", "ROME", "Łódź", "", None]
    months = [
        "Oct-25",
        "2025-11",
        "december  2025",
        "2026-01-31",
        " FEB-26 ",
        "2026-03-01 00:00:00",
        "May\t2026",
    ]
    months = 3 * months + [
        "2019-02",
        "June-26",
        "Sept 2025",
        " 2026-28-03",
        "2026-00",
        "2026-05\n",
        "",
        None,
    ]
    reports = [
        "Yield",
        "yield_",
        "Yeld",
        "Yield2",
        "Scrap",
        "Srcap",
        'A, "b"',
        "集計",
        "集😀",
        "ｚ",
        "",
        "_",
        None,
    ]
    accounts = [
        "NORTH\\ada",
        " north\\ADA ",
        "SOUTH\\ada",
        "ada",
        "ada\t",
        "a\\b\\c",
        "NORTH\\",
        "\\Éva",
        "",
        None,
    ]
    accounts += [
        "NT SERVICE\\host",
        "nt serviceDesk",
        "NT AUTHORITY\\SYSTEM",
        *(f"W\\user{n}" for n in range(60)),
    ]
    durations = [0.0, -0.005, 0.285, 1.0, 1.005, 1.01, 2.675, 9.995, 86399.999, None]

    def make_random_row() -> dict:
        report = rng.choice(reports)
        folder = rng.choice(["/A/", "/A/", "/A/B/", "//A// B/", "/", ""])
        return make_bronze_row(
            entity=rng.choice(labs),
            report_month=rng.choice(months),
            report_name=report,
            item_path=None if report is None else folder + report,
            user_name=rng.choice(accounts[: rng.choice([13, len(accounts)])]),
            user_exec_count=rng.choice([1, 1, 2, 5, 0, -1, None]),
            nb_executions=rng.choice([2, 2, 5, None]),
            avg_row_count=rng.choice([0, 1, 2, -1, None]),
            avg_byte_count=(
                rng.choice([7, 8, 2**33 + 1, None])
                if report not in ("Yeld", "_", "ｚ")
                else None
            ),
            source_lab=rng.choice(["OSLO", "R", ""]),
            source_month=rng.choice(folders),
            **{
                name: rng.choice(durations)
                for name, data_type in EXTRACT.items()
                if data_type == "double"
            },
        )

    return [make_random_row() for _ in range(count)]


def _make_edge_case_text(rng: random.Random, file_id: int) -> str | None:
    single_line_rows = [
        row
        for row in _make_edge_case_rows(rng, 8, [""])
        if row["report_month"] != "2026-05\n"
    ]
    records = [[row[name] for name in EXTRACT] for row in single_line_rows]
    edge_case_numbers = [
        "n/a",
        "1,204",
        "17.0",
        " 42 ",
        "3.5",
        " ",
        "+7",
        "1e3",
        ".5",
        "7\t",
    ]
    for record in records:
        record[rng.randrange(5, 15)] = rng.choice(edge_case_numbers)
    plain_csv = make_csv_text([HEADERS, *records])
    layouts = [
        plain_csv,
        make_csv_text([HEADERS, *records], quoting=csv.QUOTE_ALL, lineterminator="\n"),
        make_csv_text([HEADERS[::-1], *(record[::-1] for record in records)]),
        make_csv_text(
            [
                ["Note", "", *HEADERS[:9], ""],
                *(["x", "y", *record] for record in records),
            ]
        ),
        make_csv_text([[*HEADERS, "ENTITY"], *records]),
        make_csv_text([HEADERS, *records], delimiter=";"),
        "\ufeff" + make_csv_text([[f" {name.lower()} " for name in HEADERS], *records]),
        " \r\n\n" + plain_csv + "\t\n,,,\nOSLO\n" + plain_csv.rstrip(),
        to_quoted_tsv(plain_csv),
        make_csv_text([HEADERS]),
        " \n",
        "",
        None,
    ]
    return layouts[file_id % len(layouts)]
