"""Department and salary band reporting views over enriched employees.

Both are written in SQL compatible with Spark and PostgreSQL, so a store can persist them as views that reflect every
reload. Means are computed as sum / count and rounded only once, by the cast.
"""

from pyspark.sql import DataFrame

DEPARTMENT_SUMMARY = """
    SELECT department,
           count(*) AS headcount,
           CAST(sum(salary) / nullif(count(salary), 0) AS decimal(10, 2)) AS avg_salary,
           min(salary) AS min_salary,
           max(salary) AS max_salary,
           CAST(sum(tenure_years) / nullif(count(tenure_years), 0) AS decimal(3, 1)) AS avg_tenure_years
    FROM {source}
    GROUP BY department
    ORDER BY headcount DESC, department NULLS LAST
"""

BAND_DISTRIBUTION = """
    WITH bands AS (SELECT salary_band, count(*) AS employee_count FROM {source} GROUP BY salary_band)
    SELECT salary_band,
           employee_count,
           CAST(100.0 * employee_count / (SELECT sum(employee_count) FROM bands) AS decimal(5, 2)) AS percentage
    FROM bands
    ORDER BY salary_band
"""

VIEWS = {
    "dept_salary_summary": DEPARTMENT_SUMMARY,
    "salary_band_distribution": BAND_DISTRIBUTION,
}


def department_summary(employees_df: DataFrame) -> DataFrame:
    """Return headcount, mean and range of salary, and mean tenure per department, largest department first."""
    return employees_df.sparkSession.sql(DEPARTMENT_SUMMARY, source=employees_df)


def band_distribution(employees_df: DataFrame) -> DataFrame:
    """Return the employee count and percentage of the total per salary band, ordered by band name."""
    return employees_df.sparkSession.sql(BAND_DISTRIBUTION, source=employees_df)


def publish_view(report_df: DataFrame, view_name: str) -> DataFrame:
    """Create or replace a temp view for the report and return a DataFrame that reads from it."""
    report_df.createOrReplaceTempView(view_name)
    return report_df.sparkSession.table(view_name)
