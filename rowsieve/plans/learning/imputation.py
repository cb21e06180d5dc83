"""Imputation of missing salaries and departments.

Each model trains on the rows where ``held_out`` is false and predicts for all rows, so that its accuracy can
be measured on the holdout set.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.functions.text import fold
from rowsieve.operators.decision_list import suggest_labels
from rowsieve.operators.median_polish import median_polish

_MAX_SALARY = 99_999_999.99
_ESTIMATE_STEP = 0.001
_PAY_GRADE_STEP = 0.2

# Title is the strongest predictor of department. Pay grade and state alone are only a fallback for unknown titles.
DEPARTMENT_CONTEXTS = (
    (["title"], ["title", "pay_grade"], ["title", "state"]),
    (["pay_grade"], ["pay_grade", "state"], ["state"], []),
)


def log_salary_bucket(salary: Column | str, step: float) -> Column:
    """Bucket salary on a signed log scale with bucket width ``step``. Handles zero and negative amounts."""
    return F.floor(F.signum(salary) * F.log1p(F.abs(salary)) / step + 0.5)


def estimate_salaries(employees: DataFrame) -> DataFrame:
    """Add ``estimate``: the typical salary for the job, multiplied by factors for state and hire year.

    Falls back to the department when the job title is missing.
    """
    factors = {
        "job": F.coalesce(
            fold("job_title"), F.concat(F.lit("Untitled in "), fold("department"))
        ),
        "place": fold("state"),
        "hire_year": F.year("hire_date"),
    }
    df = employees.withColumns(
        {**factors, "pay": log_salary_bucket("salary", _ESTIMATE_STEP)}
    )
    model = median_polish(
        df.filter(~F.col("held_out")), "employee_id", "pay", [*factors, "job"]
    )
    magnitude = F.least(
        F.expm1(F.abs("prediction") * _ESTIMATE_STEP), F.lit(_MAX_SALARY)
    )
    estimate = (F.signum("prediction") * magnitude).alias("estimate")
    return model.predict(df, "employee_id").select(*employees.columns, estimate)


def suggest_departments(employees: DataFrame) -> DataFrame:
    """Add ``suggestion``: the department predicted from job title, refined by pay grade or state where informative."""
    features = {
        "title": fold("job_title"),
        "pay_grade": log_salary_bucket("salary", _PAY_GRADE_STEP),
        "state": fold("state"),
    }
    df = employees.withColumns(features)
    suggestions = suggest_labels(
        df.filter(~F.col("held_out")),
        df,
        "employee_id",
        "department",
        DEPARTMENT_CONTEXTS,
    )
    return employees.join(suggestions, "employee_id", "left")
