"""Generators for small edge-case tables. All data is synthetic, including the corrupted lines.

Values are sampled from short lists so that ties, duplicates, nulls and boundary cases often occur together.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lakegauge.functions.times import DAY_MS, epoch_millis
from lakegauge.prices.rules import MAIN_STORE
from lakegauge.telemetry.columns import COUNTERS

NAN, INFINITY = float("nan"), float("inf")
ONE_MICROSECOND = timedelta(microseconds=1)

# Strings that differ only in case, whitespace or Unicode form, plus two whose UTF-16 and code point orders differ.
NAMES = ["a", "A", "a ", "", "é", "é", "～", "\U0001f600"]
AMOUNTS = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    0.0,
    -0.0,
    -2.5,
    0.01,
    1.25,
    10.0,
    10.0,
    10.0,
    10.5,
    12.0,
    80.0,
    80.01,
    1000.0,
]
# The first timestamp falls in the America/New_York DST gap.
TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30, 0, 999999),
    datetime(2025, 3, 10),
    datetime(2025, 3, 16, 23, 59, 59, 5),
    datetime(2025, 4, 20, 12),
    datetime(2025, 6, 1) - ONE_MICROSECOND,
    datetime(2025, 6, 1),
    datetime(2025, 6, 23, 20) - ONE_MICROSECOND,
    datetime(2025, 6, 23, 20),
    datetime(2025, 6, 24) - ONE_MICROSECOND,
    datetime(2025, 6, 24),
    datetime(2025, 8, 1),
]
START_MS = epoch_millis(datetime(2025, 3, 9, 2, 29))


def write_edge_case_tables(schema_dir: str, output_dir: Path, seed: int = 0) -> str:
    """Write the edge-case tables using the schemas of the tables in ``schema_dir``."""
    for name, rows in _generate_tables(random.Random(seed)).items():
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_tables(schema_dir: str, output_dir: Path) -> str:
    for file in Path(schema_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(file).empty_table(), output_dir / file.name)
    return str(output_dir)


def write_tables_with_defaults(
    schema_dir: str, output_dir: Path, tables: dict[str, list[dict]]
) -> str:
    """Write partial rows, defaulting missing columns to an empty string or list, false, 0 or the Unix epoch."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        type_defaults = {pa.string(): "", pa.large_string(): "", pa.bool_(): False}
        defaults = {
            field.name: (
                []
                if pa.types.is_nested(field.type)
                else type_defaults.get(field.type, 0)
            )
            for field in schema
        }
        pq.write_table(
            pa.Table.from_pylist([defaults | row for row in rows], schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_tables(rng: random.Random) -> dict[str, list[dict]]:
    history = _generate_check_history(rng)
    pick = rng.choice
    return {
        "prices": _generate_prices(rng),
        "price_csv": _generate_price_csv(rng),
        "quality_rules": _generate_quality_rules(rng),
        "check_history": [row for row in history if row["execution_id"] != "run-0"],
        "warehouse_checks": _generate_warehouse_checks(rng, history),
        "metric_saves": _generate_metric_saves(rng),
        "event_log": _generate_event_log(rng),
        "task_history": _with_duplicates(
            rng, [_generate_task(rng) for _ in range(400)]
        ),
        "stage_history": _with_duplicates(
            rng, [_generate_stage(rng) for _ in range(200)]
        ),
        "lake_objects": _generate_object_listing(rng),
        "staged_files": _generate_object_listing(rng),
        "orders": [
            {"o_orderkey": key, "o_custkey": 1, "o_totalprice": pick([None, NAN, 0.0])}
            for key in range(9)
        ],
        "lineitem": [
            {
                "l_orderkey": key // 2,
                "l_linenumber": pick([None, 1]),
                "l_extendedprice": -1.0,
            }
            for key in range(9)
        ],
        "customer": [
            {"c_custkey": key, "c_name": pick([None, ""]), "c_acctbal": pick(AMOUNTS)}
            for key in range(9)
        ],
        "events": [],
        "part": [{"p_partkey": key} for key in (None, 1, 1)],
        "supplier": [],
        "launch_settings": [
            {
                "app_id": "a",
                "setting_name": "spark.executor.memory",
                "setting_value": "2300mb",
            }
        ]
        * 2,
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_prices(rng: random.Random) -> list[dict]:
    dates = [
        None,
        date(1969, 12, 31),
        *(date(2025, month, day) for month in (1, 2, 3, 5, 6) for day in (1, 2, 28)),
    ]

    def make_row(**overrides) -> dict:
        return {
            "collected_on": rng.choice(dates),
            "product_id": rng.choice([None, 0, -1, 2**62, *range(1, 12)]),
            "product_name": rng.choice([None, *NAMES]),
            "store": rng.choice([None, MAIN_STORE, MAIN_STORE, *NAMES]),
            "price": rng.choice(AMOUNTS),
            "delivery_id": rng.randrange(150),
            "received_at": rng.choice(TIMESTAMPS),
            **overrides,
        }

    null_keys = {"collected_on": None, "product_id": None, "store": None}
    rows = [make_row() for _ in range(600)]
    rows += [
        make_row(**null_keys, delivery_id=-1, received_at=datetime(2025, month, 2))
        for month in (1, 1, 5)
    ]
    return rows + rng.sample(rows, 6)


def _generate_price_csv(rng: random.Random) -> list[dict]:
    valid_values = [
        ["2025-03-01", "2024-02-29"],
        ["7", "-0", "007"],
        ["Rice"],
        [MAIN_STORE, "a"],
        ["1.5", "-2", "0"],
    ]
    edge_cases = [
        [
            "",
            '""',
            " ",
            "2025-02-30",
            "2025-3-1",
            "01/03/2025",
            '"2025-03-02"',
            " 2025-03-01",
            "collected_on",
            "\\N",
            "#",
            "a\rb",
        ],
        [
            "",
            "+1",
            "1.0",
            "9223372036854775807",
            "9223372036854775808",
            "2147483648",
            "٣",
            '"12"',
            "1 ",
        ],
        ["", '"Rice, 1 kg"', '"say ""hi"""', '5" nail', '""""', "back\\slash", *NAMES],
        ["", '"a"', '"a,"', *NAMES],
        ["", "NaN", "1e3", ".5", "5.", '"R$ 1,50"', "1d", '"3.25"', "1.5 "],
    ]

    def make_line(edge_case_rate: float) -> str:
        fields = [
            rng.choice(
                edge_cases[i] if rng.random() < edge_case_rate else valid_values[i]
            )
            for i in range(5)
        ]
        text = ",".join(fields)
        malformed = [
            text[: rng.randrange(len(text) + 1)],
            text + ",extra",
            text + ",",
            "   ",
        ]
        return rng.choice(malformed) if rng.random() < edge_case_rate else text

    header = "collected_on,product_id,product_name,store,price"
    files = {
        f"raw/prices/file {index} (100%)+[x].csv": [
            make_line(index / 12) for _ in range(40 + index)
        ]
        for index in range(7)
    }
    files["raw/prices/_only_header.csv"] = []
    files["raw/prices/deep/.relatório.csv"] = [
        "2025-03-01,3000000000,1,2025-03-01,4",
        '"',
        '"cut, off',
    ]
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in files.items()
        for line_no, text in enumerate([header, *lines], start=1)
    ]


def _generate_quality_rules(rng: random.Random) -> list[dict]:
    metrics = [
        "Size",
        "Completeness",
        "Distinctness",
        "Uniqueness",
        "ContainedIn",
        "NonNegative",
        "Maximum",
        "size",
    ]
    columns = [
        [],
        ["price"],
        ["store"],
        ["Store"],
        ["product_id"],
        ["collected_on"],
        ["store", "store"],
        ["price", "store"],
        [None],
    ]
    return [
        {
            "rule_id": 1000 - index,
            "check_name": rng.choice([*NAMES, "it's ${x}", metric]),
            "check_level": rng.choice(["Warning", "Error"]),
            "metric_name": metric,
            "column_names": names,
            "allowed_values": rng.choice([None, [], [None, "", "a", "it's"]]),
            "min_value": rng.choice([None, None, 0.0, 0.5]),
            "max_value": rng.choice([None, None, 1.0, INFINITY]),
        }
        for index, (metric, names) in enumerate(
            (metric, names) for metric in metrics for names in columns
        )
    ]


def _generate_check_history(rng: random.Random) -> list[dict]:
    rows = [
        {
            "check_name": rng.choice(NAMES[:2]),
            "check_level": "Warning",
            "check_status": "Warning",
            "constraint_name": rng.choice(NAMES[2:5]),
            "constraint_status": rng.choice(
                ["Success", "Success", "Success", "Failure", "success"]
            ),
            "constraint_message": rng.choice(["", "two\nlines"]),
            "execution_id": rng.choice(
                [*NAMES, *(f"run-{index}" for index in (0, *range(2, 30)))]
            ),
            "execution_ts": rng.choice(
                [datetime(1969, 12, 31, 23, 59, 59, 500000), *TIMESTAMPS]
            ),
            "subject_table": rng.choice(["teste", "teste", ""]),
        }
        for _ in range(400)
    ]
    return _with_duplicates(rng, rows)


def _generate_warehouse_checks(rng: random.Random, history: list[dict]) -> list[dict]:
    loaded = []
    for run_id in sorted({row["execution_id"] for row in history}):
        rows = [row for row in history if row["execution_id"] == run_id]
        truncated = [
            {**row, "execution_ts": row["execution_ts"].replace(microsecond=0)}
            for row in rows
        ]
        loaded += (
            rows
            if run_id == "run-0"
            else rng.choice(
                [[], truncated, truncated * 2, truncated[1:], truncated[1:] * 2, rows]
            )
        )
    return loaded


def _generate_metric_saves(rng: random.Random) -> list[dict]:
    tag_pairs = [
        ("env", "prod"),
        ("env", "prod"),
        ("env", "Prod"),
        ("tag", NAMES[-1]),
        ("tag", NAMES[-2]),
        ("tag", None),
        (None, None),
    ]
    base_ms = epoch_millis(datetime(2025, 4, 1))
    timestamps = [
        -1,
        base_ms - 1,
        epoch_millis(datetime(2025, 6, 1)),
        *(base_ms + day * DAY_MS for day in range(45)),
    ]

    def make_metric() -> dict:
        return {
            "entity": rng.choice([None, "Column"]),
            "metric_instance": rng.choice([None, "*", "*", ""]),
            "metric_name": rng.choice([None, "Size", "Size", "size"]),
            "metric_value": rng.choice(AMOUNTS),
        }

    return [
        {
            "save_id": save_id,
            "subject_table": rng.choice(["a", "a", "a", *NAMES]),
            "result_ms": rng.choice(timestamps),
            "tag_pairs": [
                {"tag_key": key, "tag_value": value}
                for key, value in rng.choices(tag_pairs, k=rng.randrange(4))
            ],
            "metric_list": [make_metric() for _ in range(rng.randrange(4))]
            * rng.choice([1, 2]),
        }
        for save_id in rng.sample(range(-1000, 1000), 700)
    ]


def _generate_event_log(rng: random.Random) -> list[dict]:
    pick = rng.choice

    def random_time_ms() -> int:
        return START_MS + 100 * rng.randrange(20)

    def sample_fields(fields: dict) -> dict:
        return {name: value for name, value in fields.items() if rng.random() < 0.7}

    def make_counters(*names: str) -> dict:
        return sample_fields(
            {
                name: pick([0, 1, 150, 999_999, 1_500_000, 2**40]) + len(name)
                for name in names
            }
        )

    def make_stage(**extra_fields) -> dict:
        info = {
            "Stage ID": rng.randrange(14),
            "Stage Attempt ID": rng.randrange(2),
            "Stage Name": pick(NAMES),
        }
        info |= {
            "Number of Tasks": rng.randrange(3),
            "Parent IDs": rng.choices(range(16), k=rng.randrange(4)),
        }
        return {
            "Stage Info": {
                **info,
                **sample_fields({"Submission Time": random_time_ms()}),
                **extra_fields,
            }
        }

    def make_task() -> dict:
        info = {
            "Task ID": rng.randrange(120),
            "Index": rng.randrange(2),
            "Launch Time": random_time_ms(),
            "Finish Time": random_time_ms(),
        }
        info |= {
            "Getting Result Time": pick([0, -1, random_time_ms()]),
            "Executor ID": pick(["1", "01", "2"]),
            "Host": pick(NAMES),
        }
        info |= {
            "Locality": pick(
                ["PROCESS_LOCAL", "NODE_LOCAL", "NO_PREF", "RACK_LOCAL", "ANY", "any"]
            ),
            "Speculative": pick([True, False]),
        }
        return {
            "Stage ID": rng.randrange(16),
            "Stage Attempt ID": rng.randrange(2),
            "Task Info": info,
        }

    def make_task_end() -> dict:
        metrics = {
            **make_counters(
                "Executor Run Time",
                "Executor CPU Time",
                "Executor Deserialize Time",
                "Executor Deserialize CPU Time",
            ),
            **make_counters(
                "Result Serialization Time",
                "JVM GC Time",
                "Result Size",
                "Disk Bytes Spilled",
            ),
            **make_counters("Memory Bytes Spilled", "Peak Execution Memory"),
            "Input Metrics": make_counters("Records Read", "Bytes Read"),
            "Output Metrics": make_counters("Records Written", "Bytes Written"),
            "Shuffle Read Metrics": make_counters(
                "Local Bytes Read",
                "Remote Bytes Read",
                "Remote Blocks Fetched",
                "Fetch Wait Time",
            ),
            "Shuffle Write Metrics": make_counters(
                "Shuffle Write Time", "Shuffle Bytes Written"
            ),
        }
        reason = {
            "Reason": pick(["Success", "Success", "success", "TaskKilled"]),
            **sample_fields({"Class Name": pick(NAMES[:4])}),
        }
        return {
            **make_task(),
            "Task End Reason": reason,
            **sample_fields({"Task Metrics": sample_fields(metrics)}),
        }

    def make_job_start() -> dict:
        properties = sample_fields(
            {
                "spark.jobGroup.id": pick(["measured", "measured", "Measured"]),
                "spark.sql.execution.id": pick(["1", "02", "x"]),
            }
        )
        required_fields = {
            "Job ID": rng.randrange(8),
            "Submission Time": random_time_ms(),
            "Stage IDs": rng.choices(range(15), k=rng.randrange(5)),
        }
        return {**required_fields, **sample_fields({"Properties": properties})}

    sql_prefix = "org.apache.spark.sql.execution.ui.SparkListener"
    settings = {
        "spark.driver.memory": ["5G", "5g", "5120m"],
        "spark.sql.shuffle.partitions": ["200", " 200"],
        "SPARK.driver.memory": ["1g"],
    }
    event_types = [
        (
            "SparkListenerApplicationStart",
            1,
            lambda: {
                "Timestamp": random_time_ms(),
                "App Name": pick(NAMES),
                "User": pick(NAMES),
            },
        ),
        ("SparkListenerApplicationEnd", 0.5, lambda: {"Timestamp": random_time_ms()}),
        (
            "SparkListenerEnvironmentUpdate",
            1,
            lambda: {
                "Spark Properties": sample_fields(
                    {k: pick(v) for k, v in settings.items()}
                )
            },
        ),
        (
            "SparkListenerExecutorAdded",
            2,
            lambda: {
                "Timestamp": random_time_ms(),
                "Executor ID": pick(["1", "01", "3"]),
                "Executor Info": {"Host": pick(NAMES), "Total Cores": pick([0, 4])},
            },
        ),
        (
            "SparkListenerExecutorRemoved",
            0.5,
            lambda: {"Timestamp": random_time_ms(), "Executor ID": pick(["1", "2"])},
        ),
        (
            f"{sql_prefix}SQLExecutionStart",
            2,
            lambda: {
                "executionId": rng.randrange(4),
                "time": random_time_ms(),
                "description": pick(NAMES),
            },
        ),
        (
            f"{sql_prefix}SQLExecutionEnd",
            1,
            lambda: {"executionId": rng.randrange(4), "time": random_time_ms()},
        ),
        ("SparkListenerJobStart", 4, make_job_start),
        (
            "SparkListenerJobEnd",
            2,
            lambda: {
                "Job ID": rng.randrange(9),
                "Completion Time": random_time_ms(),
                "Job Result": {"Result": pick(["JobSucceeded", "JobFailed"])},
            },
        ),
        ("SparkListenerStageSubmitted", 3, make_stage),
        (
            "SparkListenerStageCompleted",
            5,
            lambda: make_stage(**{"Completion Time": random_time_ms()}),
        ),
        (
            "SparkListenerStageCompleted",
            1,
            lambda: make_stage(
                **{
                    "Completion Time": random_time_ms(),
                    "Failure Reason": pick(["", "lost"]),
                }
            ),
        ),
        ("SparkListenerTaskStart", 15, make_task),
        ("SparkListenerTaskEnd", 15, make_task_end),
        (
            "SparkListenerTaskEnded",
            1,
            lambda: {
                "Stage ID": "text",
                "Task Info": [1],
                "Stage IDs": {"a": 1},
                "time": 1.5,
            },
        ),
        (
            "SparkListenerSQLExecutionStart",
            1,
            lambda: {"executionId": 9, "time": random_time_ms()},
        ),
    ]

    def make_line() -> str:
        ((name, _, make_fields),) = rng.choices(
            event_types, [weight for _, weight, _ in event_types]
        )
        text = json.dumps(
            {**make_fields(), "Event": name}
            if rng.random() < 0.3
            else {"Event": name, **make_fields()}
        )
        corrupted = [
            "",
            "  ",
            "\t",
            "null",
            "7",
            "{}",
            f"[{text}]",
            text[:-1],
            text[: len(text) // 2],
            text + "x",
            text + text,
            f"{text},{text}",
        ]
        valid_variants = [f" {text} ", text.replace("TaskEnd", "Task\\u0045nd")]
        return pick([*corrupted, *valid_variants]) if rng.random() < 0.15 else text

    line_counts = {"a": 300, "A": 150, "": 60, "short": 25, "shorter": 8}
    rows = [
        {"app_id": app_id, "line_no": 3 * index, "line_text": make_line()}
        for app_id, n_lines in line_counts.items()
        for index in range(n_lines)
    ]
    return _with_duplicates(
        rng,
        [
            *rows,
            {
                "app_id": "unreadable",
                "line_no": 1,
                "line_text": '{"Event":"SparkListenerTaskEnd"',
            },
        ],
    )


def _generate_common_fields(rng: random.Random, runs: int) -> dict:
    timestamp = rng.choice(TIMESTAMPS[3:7])
    return {
        "job_id": rng.choice([0, 0, 1, 2**31 - 1, 2**31]),
        "job_group": rng.choice([None, "", "measured"]),
        "stage_id": rng.choice([0, 0, 0, 1, -(2**31), -(2**31) - 1]),
        **{name: rng.choice([0, 0, -1, 10, 30, 31, 2**33]) for name in COUNTERS},
        "subject_table": rng.choice(["teste", "teste", "", "Teste"]),
        "execution_date": timestamp.date(),
        "execution_id": rng.choice(
            [*NAMES, *["a"] * 4, *(f"run-{index}" for index in range(runs))]
        ),
        "execution_ts": rng.choice([timestamp, TIMESTAMPS[0]]),
    }


def _generate_task(rng: random.Random) -> dict:
    launch_ms = rng.choice([-90_000, START_MS, START_MS, START_MS]) + rng.choice(
        [0, 1, *range(30_000, 6_000_000, 30_000)]
    )
    return {
        **_generate_common_fields(rng, runs=6),
        "task_index": rng.randrange(3),
        "launch_time": launch_ms,
        "finish_time": launch_ms
        + rng.choice(
            [DAY_MS, DAY_MS + 1, *[-5, 0, 1, 30_000, 60_000, 299_999, 300_000] * 30]
        ),
        "duration": rng.choice([-5, 0, 10, 10, 10, 10, 30, 31, 500]),
        "scheduler_delay": rng.randrange(3),
        "executor_id": rng.choice([None, "1"]),
        "host": rng.choice([None, *NAMES[:5]]),
        "task_locality": rng.randrange(-1, 6),
        "speculative": rng.random() < 0.1,
        "getting_result_time": rng.randrange(3),
        "successful": rng.random() < 0.7,
    }


def _generate_stage(rng: random.Random) -> dict:
    return {
        **_generate_common_fields(rng, runs=40),
        "stage_name": rng.choice([None, *NAMES]),
        "submission_time": START_MS + rng.randrange(12),
        "completion_time": START_MS + rng.randrange(12),
        "stage_duration": rng.randrange(-2, 9),
        "num_tasks": rng.choice([0, 1, 2**31 - 1]),
    }


def _generate_object_listing(rng: random.Random) -> list[dict]:
    prefixes = [
        "lake",
        "lake/raw",
        "lake/Raw",
        "lake/raw_archive",
        *["lake/output"] * 5,
        "lake/output_old",
        "lake-backup",
        "teste",
        "spark-events",
        "",
    ]
    segments = [
        "a",
        "a",
        "a",
        "A",
        "",
        "_temporary",
        "_SUCCESS",
        ".crc",
        "100% [x]*",
        "é",
        "é",
    ]
    paths = {
        "/".join([rng.choice(prefixes), *rng.choices(segments, k=rng.randrange(6))])
        for _ in range(700)
    }
    sizes = [0, 0, 1, 2**27 - 1, 2**27, 100 * 2**20]
    return [
        {
            "object_path": path,
            "size_bytes": rng.choice(sizes),
            "modified_at": rng.choice(TIMESTAMPS),
        }
        for path in sorted(paths)
    ]
