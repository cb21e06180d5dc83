"""Generate synthetic dirty exports of any size for tests and demos that must not use real personal data."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.employees.schema import FIELDS, TYPED
from rowsieve.functions.draws import DEFAULT_SEED, RowRandomGenerator
from rowsieve.operators.sampling import with_random_position
from rowsieve.plans.synthetic import defects

FIRST_ID = 1001

# Value pools and ranges for synthetic employees.
DEPARTMENTS = ("IT", "Analytics", "HR", "Finance", "Marketing", "Operations")
JOB_TITLES = (
    "Software Engineer",
    "Data Analyst",
    "Manager",
    "Director",
    "HR Specialist",
    "Accountant",
    "Marketing Lead",
    "DevOps Engineer",
)
STATUS_PROBABILITIES = {"Active": 0.6}
MANAGER_ID_RANGE = (2001, 2050)
FIRST_HIRE_DATE = date(2000, 1, 1)
BIRTH_DATE_RANGE = (date(1960, 1, 1), date(2002, 12, 31))

# Fictional names and places. The email domains are reserved for examples.
GIVEN_NAMES = (
    "Ada",
    "Ben",
    "Chloe",
    "Dev",
    "Eli",
    "Fay",
    "Gus",
    "Hana",
    "Ivo",
    "Jade",
    "Kofi",
    "Lena",
    "Milo",
    "Nia",
)
NAME_STEMS = (
    "Ash",
    "Birch",
    "Cald",
    "Dun",
    "Elm",
    "Fair",
    "Glen",
    "Hazel",
    "Iron",
    "Kings",
    "Lang",
    "Mill",
    "North",
)
SURNAME_SUFFIXES = (
    "by",
    "croft",
    "er",
    "ham",
    "ley",
    "more",
    "son",
    "well",
    "wood",
    "worth",
)
CITY_SUFFIXES = ("bridge", "field", "ford", "port", "ton", "ville")
STREET_SUFFIXES = (" Avenue", " Lane", " Road", " Street", " Street, Rear")
STATES = ("AZ", "CA", "CO", "FL", "IL", "MA", "NY", "OH", "TX", "WA")
EMAIL_DOMAINS = ("example.com", "EXAMPLE.COM", "example.org", "example.net")


def generate_ids(spark: SparkSession, num_employees: int) -> DataFrame:
    """Return consecutive values of ``employee_id``."""
    return spark.range(FIRST_ID, FIRST_ID + num_employees).toDF("employee_id")


def generate_employees(
    ids_df: DataFrame, as_of: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a valid, typed employee record for each ``employee_id``. Categorical values use mixed case."""
    rng = RowRandomGenerator("employee_id", seed)

    def random_name(salt: str, suffixes: tuple[str, ...]) -> Column:
        return F.concat(
            rng.choice(f"{salt} stem", NAME_STEMS),
            rng.choice(f"{salt} ending", suffixes),
        )

    def randomize_case(salt: str, text: Column) -> Column:
        return defects.apply_case_variant(
            text, rng.label(f"{salt} case", defects.CASE_VARIANTS, defects.UNCHANGED)
        )

    names_df = ids_df.select(
        "employee_id",
        rng.choice("first name", GIVEN_NAMES).alias("first_name"),
        random_name("last name", SURNAME_SUFFIXES).alias("last_name"),
    )
    local_part = F.concat("first_name", F.lit("."), "last_name", "employee_id")
    email = F.concat(local_part, F.lit("@"), rng.choice("mail domain", EMAIL_DOMAINS))
    attribute_cols = {
        "email": defects.apply_case_variant(
            email, rng.label("email case", {"lower": 2 / 3}, defects.UNCHANGED)
        ),
        "hire_date": rng.day("hire date", FIRST_HIRE_DATE, as_of),
        "job_title": randomize_case("title", rng.choice("title", JOB_TITLES)),
        "department": randomize_case(
            "department", rng.choice("department", DEPARTMENTS)
        ),
        "salary": rng.integer("salary", *defects.SALARY_RANGE),
        "manager_id": rng.integer("manager", *MANAGER_ID_RANGE),
        "address": F.concat_ws(
            " ", rng.integer("house", 1, 9_999), random_name("street", STREET_SUFFIXES)
        ),
        "city": random_name("city", CITY_SUFFIXES),
        "state": rng.choice("state", STATES),
        "zip_code": F.lpad(rng.integer("zip code", 0, 99_999).cast("string"), 5, "0"),
        "birth_date": rng.day("birth date", *BIRTH_DATE_RANGE),
        "status": randomize_case(
            "status", rng.label("status", STATUS_PROBABILITIES, "Inactive")
        ),
    }
    return TYPED.conform(names_df.withColumns(attribute_cols))


def dirty_export(
    employees_df: DataFrame, as_of: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Convert typed employees to strings with nulls, duplicates and malformed values, in random ``row_no`` order.

    A duplicate has the same defects as its original, because all randomness except the ordering is keyed on
    ``employee_id``.
    """
    rng = RowRandomGenerator("employee_id", seed)
    records_df = defects.add_duplicates(employees_df, rng).withColumn(
        "record", F.struct("employee_id", "is_copy")
    )
    shuffled_df = with_random_position(
        records_df, "row_no", RowRandomGenerator("record", seed)
    )
    # Injecting defects in the same stage as employee generation would produce a method too large for the JVM to compile.
    dirty_df = defects.corrupt_text(
        defects.blank_values(shuffled_df, rng), rng, as_of, salary_decimals=0
    )
    return dirty_df.select("row_no", *(F.col(name).cast("string") for name in FIELDS))
