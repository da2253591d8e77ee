"""Column names and column groups for the task table."""

# Required columns of a task export, in their standard order.
TASK_COLUMNS = (
    "workflow_id",
    "process_name",
    "task_id",
    "task_type",
    "priority_level",
    "department",
    "assigned_employee_id",
    "task_start_time",
    "task_end_time",
    "estimated_time_minutes",
    "actual_time_minutes",
    "delay_flag",
    "approval_level",
    "employee_workload",
    "cost_per_task",
)
MINUTE_COLUMNS = ("estimated_time_minutes", "actual_time_minutes")
NUMERIC_COLUMNS = (*MINUTE_COLUMNS, "employee_workload", "cost_per_task")
TIME_COLUMNS = ("task_start_time", "task_end_time")
CATEGORY_COLUMNS = tuple(
    c for c in TASK_COLUMNS if c not in (*NUMERIC_COLUMNS, *TIME_COLUMNS, "delay_flag")
)

# Placeholder for a missing id or category.
UNKNOWN = "Unknown"

# Delay model features, limited to values known before a task ends to avoid target leakage.
TEXT_FEATURES = ("task_type", "priority_level", "department", "approval_level")
START_FEATURES = ("start_hour", "start_dayofweek")
NUMERIC_FEATURES = (
    "employee_workload",
    "estimated_time_minutes",
    "cost_per_task",
    *START_FEATURES,
)
FEATURES = (*TEXT_FEATURES, *NUMERIC_FEATURES)

# The label column, and the display names for classes 0 and 1 in reports.
LABEL = "is_delayed_binary"
ON_TIME, DELAYED = "On Time", "Delayed"

# Optional hash column that identifies a distinct raw record, independent of row order.
ROW_KEY = "_row_key"

# Site assigned to records when an export does not specify one.
DEFAULT_SITE_ID = 1
