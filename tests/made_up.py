"""Small synthetic test tables, including deliberately malformed log lines."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from clickloom.schema import IMPRESSION_SCHEMA, REQUIRED_COLUMNS
from clickloom.sources.tables import TABLE_SCHEMAS, table_path

_DAYS = [(10, 2), (10, 31), (11, 1), (11, 2), (11, 3)]
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "-1",
    "NA",
    "Ab",
    "ab",
    "ab ",
    "a=b",
    'q"q',
    "é",
    "é",
    "｡",
    "𠀡",
    "a\tb",
]
_SAMPLE_TAGS = [
    "AA",
    "aa",
    "b_1",
    "z",
    "__",
    "Жук",
    "𠀡",
    "𠀡𠀢",
    "ＱＺ",
    "x²",
    "née",
    "-1",
    "77",
    "🎯",
]


def seconds(month: int, day: int, hour: int = 0) -> int:
    """Return the epoch seconds for the given UTC date and hour in 2025."""
    return int(datetime(2025, month, day, hour, tzinfo=timezone.utc).timestamp())


def make_impression(row_no: int, **overrides) -> dict:
    """Build an impression row with only the required fields and the given overrides."""
    required = {"time": seconds(11, 1), "creative_width": 320, "creative_height": 50}
    return {"row_no": row_no, "instance_id": row_no, **required, **overrides}


def _make_edge_case_impression(
    rng: random.Random, row_no: int, n_unseen_values: int
) -> dict:
    row = {}
    for field in IMPRESSION_SCHEMA:
        dtype = field.dataType.simpleString()
        choices = {"string": _EDGE_CASE_STRINGS, "boolean": [True, False]}.get(
            dtype, range(-1, 4 + n_unseen_values)
        )
        row[field.name] = rng.choice(choices)
    slot = rng.choice(
        [
            "hot",
            f"s{rng.randrange(12 + n_unseen_values)}",
            rng.choice(_EDGE_CASE_STRINGS),
        ]
    )
    tags = rng.choices([*_SAMPLE_TAGS, f"t{rng.randrange(40)}"], k=rng.randrange(14))
    row |= {
        "instance_id": 2**62 + rng.choice([1, rng.randrange(400), rng.randrange(400)]),
        "time": seconds(*rng.choice(_DAYS))
        + rng.choice([0, 86_399, rng.randrange(86_400)]),
        "creative_width": rng.choice([0, 90, 320, 1080]),
        "creative_height": rng.choice([0, 50, 100]),
        "advert_industry_inner": rng.choice(["", "_5", "1", "1_2", "1_2_3", "-1_7"]),
        "inner_slot_id": slot,
        "make": rng.choice([f"m{rng.randrange(3000)}", rng.choice(_EDGE_CASE_STRINGS)]),
        "user_tags": rng.choice([",", "|", " ", "，", "-"]).join(tags),
        "click": int(rng.random() < (0.6 if slot == "hot" else 0.1)),
    }
    if rng.random() < 0.04:
        row["click"] = rng.choice([-1, 2])
    nullable = [name for name in row if name not in REQUIRED_COLUMNS]
    return (
        row
        | dict.fromkeys(rng.sample(nullable, rng.choice([0, 1, 2, 3])))
        | {"row_no": row_no}
    )


def _make_edge_case_scores(rng: random.Random) -> list[dict]:
    rows = [{"run_name": "lone", "instance_id": 2**62 + 1, "fold": 0, "score": 0.5}]
    for run_name in ("", "a/b c_é", "run_b"):
        for instance in rng.sample(range(420), 300):
            for fold in rng.sample(range(5), rng.choice([2, 5, 5])):
                edge_case_scores = [None, float("nan"), -0.1, 1.5, 0.0, 1.0, 0.3, 0.7]
                score = (
                    rng.choice(edge_case_scores)
                    if rng.random() < 0.15
                    else rng.random()
                )
                row = {
                    "run_name": run_name,
                    "instance_id": 2**62 + instance,
                    "fold": fold,
                }
                rows += [row | {"score": score}] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


_SHORT_HEADER = "time\textra\tinstance_id\tcreative_width\tcreative_height\tos\tcreative_is_jump\tmake"

EDGE_CASE_FILES = {
    "blank.tsv": ["", ""],
    "header only.tsv": ["\t".join(IMPRESSION_SCHEMA.names)],
    "no_header.tsv": ["1\t2", "3\t4"],
    "twice+named%41.tsv": [
        "instance_id\ttime\tcreative_width\tcreative_height\tclick\tclick",
        "1\t1762387320\t1\t1\t1\tignored",
        "2\t1762397320\t1\t1\t0\t1",
    ],
    "short.tsv": [
        "",
        _SHORT_HEADER,
        '1762387320\tx\t9223372036854775807\t320.0\t50\t-0\tTRUE\t "quoted" ',
        "1762387321\t\t007\t0\t0\tN/A\tfAlSe\tnan",
        "1762387321\t\t007\t0\t0\tN/A\tfAlSe\tnan",
        "1762387322\t\t3\t1\t1",
        "1762387323\t\t4\t1\t1\tNULL\tNaN\tNone",
        "",
        _SHORT_HEADER,
        "1762387324\t\t5\t1\t1\t1\ttrue\tm\t",
        "1762387325\t\t9223372036854775808\t1\t1",
        "1762387326\t\t6\t2147483648\t1",
        *(
            f"1762387327\t\t7\t1\t1\t{os}"
            for os in ("+1", "1.00", " 1", "1e3", "１", "-", ".0")
        ),
        "1762387328\t\t8\t1\t1\t1\t1",
        "NA\t\t9\t1\t1\tbad",
        "1762387329\t\t10\t1",
        " ",
    ],
}


def make_line_rows(files: Mapping[str, Sequence[str]]) -> list[dict]:
    """Convert file lines to table rows, interleaving line IDs across files."""
    return [
        {"line_id": 100 * line_no + file_no - 300, "file_name": name, "line_text": text}
        for file_no, (name, lines) in enumerate(files.items())
        for line_no, text in enumerate(lines)
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all four tables with nulls, duplicates, hot keys, unusual text and out-of-range values."""
    rng = random.Random(7)
    train_rows = [
        _make_edge_case_impression(rng, row_no, 0)
        for row_no in rng.sample(range(-500, 5000), 700)
    ]
    train_rows.append(
        make_impression(
            2**62, click=1, user_tags=",".join(f"long{n}" for n in range(3000))
        )
    )
    return {
        "train_log": train_rows,
        "score_log": [
            _make_edge_case_impression(rng, row_no, 2)
            for row_no in rng.sample(range(-900, 900), 120)
        ],
        "log_lines": make_line_rows(EDGE_CASE_FILES),
        "shadow_scores": _make_edge_case_scores(rng),
    }


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table from rows using the named table's schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_spark_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Build a Spark DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[dict]], part: int = 0
) -> str:
    """Write one Parquet part file per table under ``data_dir``."""
    for name, rows in tables.items():
        table_dir = Path(table_path(str(data_dir), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(name, rows), table_dir / f"part-{part}.parquet")
    return str(data_dir)


def write_files(output_dir: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write text files to ``output_dir``."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (output_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(output_dir)


def to_tsv_lines(rows: Sequence[dict]) -> list[str]:
    """Format log rows as TSV lines with a header, ordered by ``row_no``."""
    columns = [name for name in rows[0] if name != "row_no"]
    ordered = sorted(rows, key=lambda row: row["row_no"])
    fields = (
        ["" if row[name] is None else str(row[name]) for name in columns]
        for row in ordered
    )
    return ["\t".join(line) for line in (columns, *fields)]
