"""Employee export columns and target table definitions."""

from rowsieve.spec import Field, TableSpec

# Export fields in their default order.
FIELDS = (
    "employee_id",
    "first_name",
    "last_name",
    "email",
    "hire_date",
    "job_title",
    "department",
    "salary",
    "manager_id",
    "address",
    "city",
    "state",
    "zip_code",
    "birth_date",
    "status",
)

# Row number in arrival order, used to pick the first occurrence during deduplication.
ROW_NO = Field("row_no", "bigint", required=True, unique=True)

# Cleaned employees: the typed fields, five derived columns and two audit timestamps.
CLEAN = TableSpec(
    "employees_clean",
    (
        Field("employee_id", "bigint", required=True, unique=True),
        Field("first_name", "string", required=True, max_length=50),
        Field("last_name", "string", required=True, max_length=50),
        Field("full_name", "string", required=True, max_length=100),
        Field("email", "string", required=True, unique=True, max_length=100),
        Field("email_domain", "string", max_length=50),
        Field("hire_date", "date", required=True),
        Field("job_title", "string", max_length=100),
        Field("department", "string", max_length=50),
        Field("salary", "decimal(10,2)"),
        Field("salary_band", "string", max_length=20),
        Field("manager_id", "bigint"),
        Field("address", "string"),
        Field("city", "string", max_length=50),
        Field("state", "string", max_length=2),
        Field("zip_code", "string", max_length=10),
        Field("birth_date", "date"),
        Field("age", "int"),
        Field("tenure_years", "decimal(3,1)"),
        Field("status", "string", max_length=20, default="Active"),
        Field("created_at", "timestamp_ntz", stamped=True, set_once=True),
        Field("updated_at", "timestamp_ntz", stamped=True),
    ),
    key="employee_id",
    indexed=("department", "salary_band", "status", "hire_date"),
)

# Quarantine table for rejected records.
REJECTED = TableSpec(
    "employees_rejected",
    (
        Field("reject_id", "bigint", required=True, unique=True),
        Field("raw_data", "string"),
        Field("reject_reason", "string", max_length=255),
        Field("rejected_at", "timestamp_ntz", stamped=True),
    ),
    key="reject_id",
)

# Quarantine table that also stores each record's source row number.
TRACED_REJECTED = REJECTED.extended(REJECTED.name, ROW_NO)

# Raw records, with every export field as a string.
TEXT_FIELDS = tuple(Field(name, "string") for name in FIELDS)
UNDECIDED = TableSpec("employees_undecided", (ROW_NO, *TEXT_FIELDS), key="row_no")

# Typed fields without the derived columns. STORED adds the audit timestamps.
TYPED = TableSpec("employees", CLEAN.pick(*FIELDS), key="employee_id")
STORED = TYPED.extended("employees_stored", *CLEAN.pick("created_at", "updated_at"))

# Staging table for typed rows from uploads, which have no status column.
STAGED = TableSpec(
    "employees_staged",
    (
        Field("stage_id", "bigint"),
        Field("batch_id", "bigint"),
        *(field for field in TYPED.unconstrained().fields if field.name != "status"),
    ),
)

# Change data capture (CDC) feed. In a delete event, the id is the only employee field set.
CHANGES = TableSpec(
    "employee_changes",
    (
        Field("change_id", "bigint"),
        Field("change_type", "string"),
        Field("changed_at", "timestamp_ntz"),
        Field("received_at", "timestamp_ntz"),
        *TYPED.unconstrained().fields,
    ),
)
