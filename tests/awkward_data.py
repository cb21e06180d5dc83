"""A small dataset consisting mostly of edge cases. All values are synthetic, and many are intentionally malformed."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from rowsieve.employees import validation
from rowsieve.employees.schema import FIELDS
from tests.support import to_raw_fields

BLANKS = [None, "", "  "]
NAMES = [
    *("ana", "Ana", "anna", " BEN ", "van dyke", "smith-LEE"),
    *("\tøle", "a\N{NO-BREAK SPACE}b", "Жора", "o'x  y", "n" * 50, "🏠"),
]
ID_STRINGS = [
    "7",
    "07",
    "7 ",
    "7.0",
    "+7",
    "-7",
    "7.9",
    "E7",
    "1e3",
    "\t7",
    ".5",
    "9223372036854775807",
    "9" * 19,
]
EMAILS = [
    "a@x.test",
    "A@X.TEST",
    " a@x.test",
    "a@x.test\n",
    "a@@x.test",
    "ax.test",
    "a@",
    "a@ ",
    "é@x.test",
    "a@x.t",
]
DATE_STRINGS = [
    *(
        "2026-01-01",
        "2026-01-02",
        "2020-1-5",
        " 2020-01-05 10:00",
        "2020-01-05T00:00Z",
        "2020-02-29",
        "1900-01-01",
    ),
    *(
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "0000-01-01",
        "2021-02-29",
        "2020-01-155",
        "12020-01-01",
        "unknown",
    ),
]
SALARY_STRINGS = [
    "49999.995",
    "$50,000",
    "80 000\t",
    "80000.01",
    "-$5.005",
    "1.15E+05",
    ".5",
    "5.",
    "$",
    "n/a",
    "1e8",
]
DEPARTMENTS = [
    None,
    "",
    " ",
    "IT",
    "it",
    "IT ",
    "r&d",
    "Health and safety",
    "a/b=c%d",
    "__HIVE_DEFAULT_PARTITION__",
]
ADDRESSES = [
    None,
    "",
    " 1 Elm St ",
    '2 "B", Oak',
    "3\nAsh",
    "4\r\nAsh\r\n",
    "5\\",
    '\\"',
    "6|7",
    "#8",
    '"',
    "x" * 3000,
]
SALARIES = [
    None,
    "0",
    "-1",
    "49999.99",
    "50000",
    "80000",
    "80000.01",
    "0.01",
    "99999999.99",
    "-99999999.99",
]
DATES = [
    *(date(2026, 1, 1), date(2026, 1, 2), date(2001, 1, 1), date(1900, 1, 1)),
    *(date(1582, 10, 10), date(1, 1, 1), date(9999, 12, 31)),
]
# The first two fall in a daylight saving time gap or overlap in some time zones.
TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 12, 31, 23, 59, 59, 999999),
]
REJECT_REASONS = [
    validation.MISSING_FIELD,
    validation.DUPLICATE,
    validation.FUTURE_HIRE,
    validation.FUTURE_HIRE,
    None,
    "",
]
_FILE_WITH_INTERNAL_COLUMNS = {
    "file_id": 99,
    "content": "_seen,email,badge,_\nyes,a@,B7,x\n",
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Return the generated rows for each table, keyed by table name."""
    rng = random.Random(seed)
    stored_rows = [_stored_row(rng, employee_id) for employee_id in range(-5, 200)]
    exported_rows = [
        {"row_no": 6_000 + i, **to_raw_fields(row)}
        for i, row in enumerate(stored_rows[::2])
    ]
    files = [_export_file(rng, file_id) for file_id in rng.sample(range(-12, 120), 16)]
    return {
        "employees_raw": [
            _raw_row(rng, row_no) for row_no in rng.sample(range(-50, 5_000), 600)
        ]
        + exported_rows,
        "export_files": files
        + [file | {"file_id": 200 + i} for i, file in enumerate(files[:3])],
        "employees_stored": stored_rows,
        "employees_staged": [
            _staged_row(rng, stage_id) for stage_id in rng.sample(range(-9, 999), 150)
        ],
        "employee_changes": rng.choices(
            [_change_row(rng, change_id) for change_id in range(300)], k=400
        ),
        "reject_archive": [
            _reject_row(rng, reject_id) for reject_id in rng.sample(range(999), 200)
        ],
        "daily_exports": [
            _daily_row(rng, row_no) for row_no in rng.sample(range(-50, 5_000), 700)
        ],
        "file_deliveries": [_export_file(rng, file_id) for file_id in range(-3, 13)]
        + [_FILE_WITH_INTERNAL_COLUMNS],
    }


def _maybe_edge_case(rng, default, edge_cases, probability=0.15):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _text_fields(rng) -> dict:
    employee_id = rng.randrange(900)
    return {
        "employee_id": _maybe_edge_case(
            rng, str(employee_id), [*ID_STRINGS, *BLANKS, f"0{employee_id}"]
        ),
        "first_name": _maybe_edge_case(rng, rng.choice(NAMES), BLANKS, 0.03),
        "last_name": _maybe_edge_case(rng, rng.choice(NAMES), BLANKS, 0.03),
        "email": _maybe_edge_case(
            rng, f"P{rng.randrange(2_000)}@x.test", EMAILS + BLANKS
        ),
        "hire_date": _maybe_edge_case(rng, "2020-01-01", DATE_STRINGS + BLANKS, 0.4),
        "job_title": rng.choice([*BLANKS, "clerk", "Clerk ", "t" * 101]),
        "department": rng.choice(DEPARTMENTS),
        "salary": rng.choice(SALARY_STRINGS + BLANKS),
        "manager_id": rng.choice(ID_STRINGS + BLANKS),
        "address": rng.choice(ADDRESSES),
        "city": None,
        "state": rng.choice([*BLANKS, "ca", "CA  ", "CAL"]),
        "zip_code": rng.choice([*BLANKS, "00501", "12345-67890"]),
        "birth_date": rng.choice(DATE_STRINGS + BLANKS),
        "status": _maybe_edge_case(
            rng,
            rng.choice([*BLANKS, "Active", " on leave", "ACTIVE"]),
            ["actve", "Activ"],
            0.01,
        ),
    }


def _typed_fields(rng, emp_id: int) -> dict:
    salary = _maybe_edge_case(rng, str(rng.randrange(40_000, 90_000)), SALARIES, 0.3)
    return {
        "employee_id": emp_id,
        "first_name": rng.choice([*NAMES, ""]),
        "last_name": rng.choice(NAMES[:4]),
        "email": _maybe_edge_case(
            rng,
            f"p{emp_id}@x.test",
            [f" P{emp_id}@X.test", f"p{emp_id}", f"{emp_id}@a@{'b' * 60}"],
        ),
        "hire_date": _maybe_edge_case(rng, date(2020, 1, 1), DATES, 0.4),
        "job_title": rng.choice([None, "", "clerk", "Clerk ", "CLERK", "chief"]),
        "department": rng.choice(DEPARTMENTS),
        "salary": salary and Decimal(salary),
        "manager_id": _maybe_edge_case(
            rng,
            emp_id - rng.randint(1, 3),
            [None, emp_id, emp_id + 2, emp_id + 5, 9_999],
        ),
        "address": rng.choice(ADDRESSES),
        "city": rng.choice([None, "Elmton", "🏠" * 50]),
        "state": rng.choice([None, "", "CA", "ny"]),
        "zip_code": rng.choice([None, "", "00501"]),
        "birth_date": rng.choice([None, *DATES]),
        "status": rng.choice([None, "", "Active", "active", "Inactive"]),
    }


def _raw_row(rng, row_no: int) -> dict:
    metadata = {
        "source_system": rng.choice([None, "", "north"]),
        "exported_at": rng.choice([None, *TIMESTAMPS]),
    }
    return {"row_no": row_no, **metadata, **_text_fields(rng)}


def _daily_row(rng, row_no: int) -> dict:
    day = rng.randint(1, 8)
    overrides = {"email": None} if day == 7 else {}
    return (
        _raw_row(rng, row_no)
        | {"exported_at": _maybe_edge_case(rng, datetime(2025, 11, day), [None])}
        | overrides
    )


def _export_file(rng, file_id: int) -> dict:
    header = rng.choice(
        [
            FIELDS,
            FIELDS,
            rng.sample(FIELDS, 15),
            FIELDS[:9],
            ("badge, old", *FIELDS, "Email"),
        ]
    )
    line_end = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=line_end,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerows([[]] * rng.randrange(2) + [header])
    for _ in range(rng.choice([0, 1, 30, 30])):
        fields = _text_fields(rng)
        values = [fields.get(name, "x") for name in header]
        writer.writerow(
            _maybe_edge_case(
                rng, values, [values[:6], [*values, "y"], [], [""], [" "], ["", ""]]
            )
        )
    content = rng.choice(
        [buffer.getvalue()] * 4
        + [buffer.getvalue().removesuffix(line_end)] * 4
        + ["", line_end]
    )
    return {"file_id": file_id, "content": content}


def _stored_row(rng, emp_id: int) -> dict:
    return _typed_fields(rng, emp_id) | {
        name: rng.choice([None, *TIMESTAMPS]) for name in ("created_at", "updated_at")
    }


def _staged_row(rng, stage_id: int) -> dict:
    fields = _typed_fields(rng, rng.randrange(150, 400)) | {
        "department": rng.choice([None, "it", "d" * 300, "New"])
    }
    defects = [{name: None} for name in validation.CRITICAL_FIELDS] + [
        {"state": " CA"},
        {"state": "CA  "},
    ]
    metadata = {"stage_id": stage_id, "batch_id": rng.choice([1, rng.randrange(60)])}
    return metadata | fields | _maybe_edge_case(rng, {}, defects)


def _change_row(rng, change_id: int) -> dict:
    emp_id = rng.choice([3, rng.randrange(170, 230)])
    op = rng.choice(["upsert", "upsert", "delete", "DELETE"])
    overrides = {
        "department": None,
        "salary": None,
        "status": None,
        "email": rng.choice([None, "p1@x.test"]),
    }
    fields = _typed_fields(rng, emp_id) | rng.choice([{}, overrides])
    changed_at = _maybe_edge_case(
        rng, datetime(2025, 9, 20) + timedelta(days=rng.randrange(110)), TIMESTAMPS
    )
    delay = timedelta(hours=1, microseconds=rng.choice([-(10**10), -1, 0, 1, 10**13]))
    metadata = {
        "change_id": change_id,
        "change_type": op,
        "changed_at": changed_at,
        "received_at": changed_at + delay,
    }
    return metadata | ({"employee_id": emp_id} if op == "delete" else fields)


def _reject_row(rng, reject_id: int) -> dict:
    raw_data = f"{rng.randrange(180, 220)}|a|b|P{rng.randrange(400)}@x.test|{rng.choice(DATE_STRINGS)}"
    return {
        "reject_id": reject_id,
        "raw_data": _maybe_edge_case(
            rng, raw_data, [None, "", "||||", "1|a|b|c", "1|a|b|c|2020-01-01|x"], 0.4
        ),
        "reject_reason": rng.choice(REJECT_REASONS),
        "rejected_at": _maybe_edge_case(
            rng, rng.choice(TIMESTAMPS), [None, datetime(2025, 1, rng.randint(1, 9))]
        ),
    }
