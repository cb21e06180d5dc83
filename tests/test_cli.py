"""End-to-end CLI tests, from generating an export to verifying the loaded data."""

import uuid
from pathlib import Path

import pytest

from rowsieve.catalog import get_named_queries
from rowsieve.cli import main
from rowsieve.employees.schema import CHANGES, FIELDS
from rowsieve.settings import overriding
from rowsieve.sources.database import Database
from rowsieve.workspace import get_checkpoint_dir
from tests.support import to_multiset, make_change, frame

AS_OF_ARGS = ["--as-of", "2026-01-01"]
CSV_HEADER = "employee_id,first_name,last_name,email,hire_date"


@pytest.fixture(autouse=True)
def no_real_database(spark, monkeypatch):
    for name in ("PG_HOST", "PG_USER", "PG_PASSWORD"):
        monkeypatch.delenv(name, raising=False)


@pytest.fixture
def in_warehouse(tmp_path) -> list[str]:
    return [
        "--warehouse",
        str(tmp_path / "tables"),
        "--namespace",
        f"cli_{uuid.uuid4().hex}",
    ]


def test_generate_load_and_verify(spark, tmp_path, in_warehouse, capsys):
    export_path = str(tmp_path / "export")
    assert main(["generate", export_path, *AS_OF_ARGS]) == 0
    assert main(["verify", *in_warehouse]) == 1
    assert (
        main(["load", export_path, *in_warehouse, *AS_OF_ARGS, "--on-breach", "refuse"])
        == 0
    )
    assert main(["verify", *in_warehouse, *AS_OF_ARGS]) == 0
    assert "|Duplicate employee_id or email|50 " in capsys.readouterr().out
    table_paths = [
        str(tmp_path / "tables" / name)
        for name in ("employees_clean", "employees_rejected")
    ]
    assert sum(spark.read.parquet(path).count() for path in table_paths) == 1_250
    assert main(["verify", *in_warehouse, "--as-of", "2020-01-01"]) == 1


def test_configured_database_is_default_target(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        "employee_id,first_name,last_name,email,hire_date\nE7,ana,ito,ana@example.com,2020-01-01\n"
    )
    assert main(["setup"]) == 1
    with overriding(spark, {"spark.rowsieve.jdbc.url": Database.embedded(spark).url}):
        assert main(["setup"]) == 0
        assert main(["load", str(export_path)]) == 1
        assert main(["load", str(export_path), "--on-breach", "quarantine"]) == 0
        assert main(["verify"]) == 0


def test_empty_export_preserves_tables_and_leaves_no_temp_files(
    spark, tmp_path, in_warehouse
):
    export_path = tmp_path / "export.csv"
    temp_files_before = set(Path(get_checkpoint_dir(spark)).glob("rowsieve/*/*"))
    export_path.write_text(f"{CSV_HEADER}\n1\n")
    assert main(["load", str(export_path), *in_warehouse]) == 0
    export_path.write_text(f"{CSV_HEADER}\n")
    assert main(["load", str(export_path), *in_warehouse]) == 1
    assert (
        spark.read.parquet(str(tmp_path / "tables" / "employees_rejected")).count() == 1
    )
    assert (
        set(Path(get_checkpoint_dir(spark)).glob("rowsieve/*/*")) == temp_files_before
    )


@pytest.mark.parametrize(
    "header",
    [CSV_HEADER.replace(",", ";"), CSV_HEADER.replace("employee_id", "Employee_ID")],
)
def test_load_rejects_export_missing_required_columns(
    spark, tmp_path, in_warehouse, caplog, header
):
    export_path = tmp_path / "export.csv"
    export_path.write_text(f"{CSV_HEADER}\n1,a,b,a@x.test,2020-1-1\n")
    assert main(["load", str(export_path), *in_warehouse]) == 0
    export_path.write_text(f"{header}\n2,c,d,c@x.test,2020-1-1\n")
    assert main(["load", str(export_path), *in_warehouse]) == 1
    assert "export.csv lacks employee_id" in caplog.text
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "tables" / "employees_clean")).select(
            "employee_id"
        )
    ) == to_multiset([(1,)])


def test_verify_checks_named_load_until_undone(tmp_path, in_warehouse):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        f"{CSV_HEADER}\n7,a,b,a@x.test,2020-1-1\n07,c,d,c@x.test,2020-1-1\n"
    )
    assert main(["load", str(export_path), *in_warehouse, "--name", "repeats"]) == 0
    assert main(["verify", *in_warehouse]) == 1
    assert main(["undo", "other", *in_warehouse]) == 1
    assert main(["undo", "repeats", *in_warehouse]) == 0
    assert main(["verify", *in_warehouse]) == 0


def test_rejected_records_can_keep_extra_columns(spark, tmp_path, in_warehouse):
    export_path = tmp_path / "export.csv"
    export_path.write_text(f"badge,{CSV_HEADER},_seen\nB7,1,a,b,a@,2020-1-1,yes\n")
    assert main(["load", str(export_path), *in_warehouse, "--keep-extra-columns"]) == 0
    rejected_df = spark.read.parquet(str(tmp_path / "tables" / "employees_rejected"))
    assert rejected_df.first().raw_data == "B7|1|a|b|a@|2020-1-1"


def test_long_report_shows_truncation_notice_and_can_be_written_in_full(
    spark, tmp_path, capsys
):
    (tmp_path / "drop").mkdir()
    for i in range(51):
        (tmp_path / "drop" / f"{i}.csv").write_text("employee_id\n1\n")
    assert main(["audit", str(tmp_path / "drop")]) == 0
    assert "There are more rows" in capsys.readouterr().out
    assert (
        main(["audit", str(tmp_path / "drop"), "--output", str(tmp_path / "report")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 51


def test_audit(tmp_path, capsys):
    (tmp_path / "drifted.csv").write_text("employee_id\n1\n")
    (tmp_path / "sound.csv").write_text(",".join(FIELDS))
    assert main(["audit", str(tmp_path)]) == 0
    output = capsys.readouterr().out
    assert "drifted.csv" in output
    assert "sound.csv" not in output


def test_load_upsert_follow_and_verify_use_same_table(spark, tmp_path, in_warehouse):
    export_path = tmp_path / "export.csv"
    feed_dir = str(tmp_path / "feed")
    reports_dir = tmp_path / "reports"
    valid_lines = "".join(
        f"{employee_id},a,b,a{employee_id}@x.test,2020-1-1\n"
        for employee_id in range(1, 10)
    )
    export_path.write_text(f"{CSV_HEADER}\n{valid_lines}50,e,f,e@,2020-1-1\n")
    assert main(["load", str(export_path), *in_warehouse]) == 0
    export_path.write_text(
        f"{CSV_HEADER}\n10,c,d,c@x.test,2020-1-1\n51,g,h,g@,2020-1-1\n"
    )
    assert main(["upsert", str(export_path)]) == 1
    assert main(["upsert", str(export_path), *in_warehouse]) == 0
    changes = [
        make_change(1, 1, day=1, change_type="delete"),
        make_change(2, 11, day=1, department="Legal"),
    ]
    frame(spark, changes, CHANGES.schema).write.parquet(feed_dir)
    assert (
        main(["follow", feed_dir, *in_warehouse, "--output", str(reports_dir / "live")])
        == 0
    )
    assert main(["verify", *in_warehouse, "--output", str(reports_dir)]) == 0

    assert to_multiset(
        spark.read.parquet(str(reports_dir / "summary")).select(
            "total_clean", "total_rejected"
        )
    ) == to_multiset([(10, 2)])
    for summary_df in (
        spark.read.parquet(str(reports_dir / "live")),
        spark.table(f"{in_warehouse[-1]}.dept_salary_summary"),
    ):
        assert to_multiset(summary_df.select("department", "headcount")) == to_multiset(
            [("Legal", 1), (None, 9)]
        )
    assert main(["compact", *in_warehouse]) == 0
    compacted_df = spark.read.parquet(str(tmp_path / "tables" / "employees_clean"))
    assert to_multiset(compacted_df.select("employee_id")) == to_multiset(
        (employee_id,) for employee_id in range(2, 12)
    )


def test_land(spark, tmp_path, in_warehouse):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "export.csv").write_text("employee_id\n1\n")
    assert main(["land", str(tmp_path / "drop"), *in_warehouse]) == 0
    assert (
        spark.read.parquet(str(tmp_path / "tables" / "employees_landed")).count() == 1
    )


def test_named_queries_run_on_captured_load(spark, tmp_path, in_warehouse):
    export_path = tmp_path / "north.csv"
    data_dir = str(tmp_path / "dataset")
    export_path.write_text(
        ",".join(FIELDS)
        + "\n7,a,b,a@x.test,2020-1-1\n07,c,d,c@x.test,2020-1-1\n8,e,f,e@,2020-1-1\n"
    )
    assert main(["load", str(export_path), *in_warehouse]) == 0
    assert main(["capture", str(export_path), data_dir, *in_warehouse]) == 0
    expected = {
        "email_defect_breakdown": [
            ("north.csv", "none", 2),
            ("north.csv", "no_domain", 1),
        ],
        "management_chains": [(7, "top", 7, 0)],
        "reject_breakdown": [("Invalid email format", 1)],
        "duplicate_ids": [],
    }
    for name, rows in expected.items():
        assert to_multiset(get_named_queries()[name](spark, data_dir)) == to_multiset(
            rows
        )


def test_run_and_list(spark, sample_dataset, tmp_path, capsys):
    assert (
        main(
            [
                "run",
                "preview_loaded_rows",
                sample_dataset,
                *AS_OF_ARGS,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10
    assert main(["run", "no_such_query", sample_dataset]) == 1
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        get_named_queries()
    )
