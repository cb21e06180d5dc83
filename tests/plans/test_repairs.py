"""Tests for record repair and typo detection. The corrupted values are synthetic."""

from pyspark.sql import functions as F

from rowsieve.operators.similarity import find_similar_pairs
from rowsieve.plans.quality.repairs import find_likely_typos, repair_records
from tests.support import to_multiset, frame, make_raw_df, record


def repair_values(spark, column: str, values) -> list:
    raw_df = make_raw_df(
        spark,
        [record(row_no, **{column: value}) for row_no, value in enumerate(values)],
    )
    return [row[column] for row in repair_records(raw_df).orderBy("row_no").collect()]


def test_emails_are_repaired_only_if_result_is_valid(spark, either_join):
    expected_repairs = {
        "\ta@x.test\N{NO-BREAK SPACE}": "a@x.test",
        "b@@mail.x.test": "b@mail.x.test",
        " cMail.X.test": "c@Mail.X.test",
        "dx.test": "d@x.test",
    }
    unrepairable = [None, "", " ", "x.test", "eunknown.test", " f@ ", "g@h@x.test"]
    assert repair_values(spark, "email", [*expected_repairs, *unrepairable]) == [
        *expected_repairs.values(),
        *unrepairable,
    ]


def test_missing_at_sign_is_inserted_only_before_dominant_domain(spark):
    common_domain_emails = [f"p{i}@corp.test" for i in range(20)]
    assert (
        repair_values(
            spark,
            "email",
            ["ann.smithcorp.test", "smit@hcorp.test", *common_domain_emails],
        )[0]
        == "ann.smith@corp.test"
    )
    assert (
        repair_values(
            spark,
            "email",
            ["ann.smithcorp.test", "smit@hcorp.test", *common_domain_emails[:3]],
        )[0]
        == "ann.smithcorp.test"
    )


def test_email_repair_handles_long_domains(spark):
    domain = "d" * 400 + ".test"
    assert (
        repair_values(spark, "email", [f"ann{domain}", f"ben@{domain}"])[0]
        == f"ann@{domain}"
    )


def test_dates_are_repaired_only_if_unambiguous(spark):
    expected_repairs = {
        "20200131": "2020-01-31",
        " 31/1/2020": "2020-01-31",
        "01/31/2020": "2020-01-31",
        "5/5/2020": "2020-05-05",
    }
    unchanged = [
        None,
        "01/02/2020",
        "31/02/2020",
        "20201301",
        "2020-1-5 10:00",
        "unknown",
    ]
    assert repair_values(spark, "hire_date", [*expected_repairs, *unchanged]) == [
        *expected_repairs.values(),
        *unchanged,
    ]


def test_typos_require_low_frequency_and_small_relative_edit_distance(spark):
    counts = {"Légal": 40, " LEGAL": 2, "Regal": 3, "QA": 40, "QB": 1, "Archives": 1}
    names = [name for name, count in counts.items() for _ in range(count)]
    raw_df = make_raw_df(
        spark, [record(row_no, department=name) for row_no, name in enumerate(names)]
    )
    assert to_multiset(find_likely_typos(raw_df, ["department"])) == to_multiset(
        [("department", "Legal", 2, "Légal", 40, 1)]
    )


def test_rare_spellings_are_paired_with_common_ones_only(spark):
    variants = [f"Eng{chr(0x4E00 + i)}neer" for i in range(600)]
    spellings_df = frame(
        spark, [(name, 0) for name in ["Engineer", *variants]], "name string, block int"
    )
    pairs_df = find_similar_pairs(
        spellings_df,
        "name",
        ["block"],
        F.col("name"),
        2,
        involving=F.col("name") == "Engineer",
    )
    assert pairs_df.count() == 600

    raw_df = make_raw_df(
        spark,
        [
            record(row_no, job_title=name)
            for row_no, name in enumerate(["Engineer"] * 20 + variants)
        ],
    )
    assert to_multiset(
        find_likely_typos(raw_df, ["job_title"]).select("value", "suggestion")
    ) == to_multiset((v, "Engineer") for v in variants)
