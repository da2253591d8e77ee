"""Select the tasks and candidate employees for each site's reassignment study.

Selection is the only study step that processes a site's full data. It reduces each site to its top N
rows before every shuffle by site, so a site with a large share of the history does not cause partition skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskloom.operators.features import derive_features
from taskloom.operators.joins import SkewedJoinLookup
from taskloom.operators.ordering import top_n_per_group, rank_rows
from taskloom.parallel import map_concurrently
from taskloom.plans import pricing, workforce
from taskloom.plans.rules import PlanningRules
from taskloom.schema import START_FEATURES, TEXT_FEATURES, UNKNOWN
from taskloom.sources.workspace import materialize_in_buckets

_TASK_ATTRIBUTES = (
    "task_id",
    *TEXT_FEATURES,
    "estimated_time_minutes",
    "task_start_time",
)
# Columns a study requires from the prepared tasks.
STUDY_INPUT_COLUMNS = tuple(
    dict.fromkeys((*workforce.PROFILE_INPUT_COLUMNS, *_TASK_ATTRIBUTES))
)

# Employee eligibility reasons, in descending order of priority.
ELIGIBILITY_REASONS = ("department", "original", "busiest")


def latest_tasks(tasks: DataFrame, count: int) -> DataFrame:
    """Return each site's latest tasks with their ``position``, excluding all rows with a missing or duplicated ID."""
    key_columns = ("site_id", "task_id")
    unique_tasks = (
        tasks.filter(F.col("task_id") != UNKNOWN)
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("rows"),
            *(
                F.first(name).alias(name)
                for name in tasks.columns
                if name not in key_columns
            ),
        )
        .filter("rows = 1")
        .drop("rows")
    )
    return top_n_per_group(
        unique_tasks,
        ["site_id"],
        [F.desc_nulls_last("task_start_time"), F.desc("task_id")],
        count,
    )


def _collect_latest_tasks_per_site(history: DataFrame, count: int) -> DataFrame:
    """Return one row per site with an array of up to ``count`` latest ``tasks`` and their planning aggregates."""
    task_columns = [
        name for name in (*_TASK_ATTRIBUTES, "home_site_id") if name in history.columns
    ]
    original_assignee = F.col("assigned_employee_id").alias("original_employee_id")
    latest = derive_features(
        latest_tasks(
            history.select("site_id", *task_columns, original_assignee), count
        ),
        START_FEATURES,
    )
    return latest.groupBy("site_id").agg(
        *pricing.demand_aggregates(),
        F.median("estimated_time_minutes").alias("median"),
        F.collect_set("department").alias("departments"),
        F.collect_set("original_employee_id").alias("originals"),
        F.sort_array(
            F.collect_list(
                F.struct(*task_columns, *START_FEATURES, "original_employee_id")
            )
        ).alias("tasks"),
    )


def _filter_eligible_profiles(
    profiles: DataFrame, sites: SkewedJoinLookup, shortlist_size: int
) -> DataFrame:
    """Return the profiles eligible for each site's selected tasks, with the highest-priority ``reason``.

    An employee is eligible if they belong to one of the site's ``departments``, appear in its ``originals``, or
    rank among its busiest. ``shortlist_length`` is the larger of the shortlist size and the original assignee count.
    """
    busiest = top_n_per_group(
        profiles, ["site_id"], workforce.task_count_order(), shortlist_size
    )
    is_original = F.array_contains("originals", F.col("assigned_employee_id"))
    in_department = F.array_contains("departments", F.col("primary_department"))
    # The union duplicates the busiest employees. The copy with a position is kept only if no other reason applies.
    return (
        sites.attach_to(profiles.unionByName(busiest, allowMissingColumns=True))
        .filter(F.isnull("position") == (in_department | is_original))
        .select(
            *profiles.columns,
            is_original.alias("is_original"),
            F.when(in_department, "department")
            .when(is_original, "original")
            .otherwise("busiest")
            .alias("reason"),
            F.greatest(F.size("originals"), F.lit(shortlist_size)).alias(
                "shortlist_length"
            ),
        )
    )


def _reliability_order() -> list[Column | str]:
    reason_rank = F.array_position(F.lit(list(ELIGIBILITY_REASONS)), F.col("reason"))
    return [
        "employee_delay_rate",
        "average_workload",
        F.desc("historical_task_count"),
        reason_rank,
        "assigned_employee_id",
    ]


@dataclass(frozen=True)
class Selection:
    """Employee profiles, the selected tasks (one row per site), and the employees eligible for those tasks."""

    rules: PlanningRules
    profiles: DataFrame
    sites: DataFrame
    eligible: DataFrame

    @classmethod
    def from_history(
        cls, history: DataFrame, rules: PlanningRules = PlanningRules()
    ) -> "Selection":
        """Build a selection from the prepared task history."""
        site_tasks, profiles = map_concurrently(
            history.sparkSession,
            lambda transform: materialize_in_buckets(history, ["site_id"], transform),
            [
                lambda tasks: _collect_latest_tasks_per_site(tasks, rules.task_count),
                workforce.build_employee_profiles,
            ],
        )
        sites = SkewedJoinLookup(site_tasks, ["site_id"], is_stored=True)
        return cls(
            rules,
            profiles,
            sites.table,
            _filter_eligible_profiles(profiles, sites, rules.shortlist_size),
        )

    def candidates(self) -> DataFrame:
        """Return each site's most reliable eligible employees plus all of its original assignees.

        Only the original assignees and up to ``shortlist_length`` others can qualify, which bounds the shuffle size.
        """
        sort_keys = _reliability_order()
        max_candidates = self.rules.task_count + max(
            self.rules.task_count, self.rules.shortlist_size
        )
        return (
            top_n_per_group(
                self.eligible,
                ["site_id"],
                [F.desc("is_original"), *sort_keys],
                max_candidates,
            )
            .withColumn(
                "position",
                F.row_number().over(Window.partitionBy("site_id").orderBy(*sort_keys)),
            )
            .filter("position <= shortlist_length OR is_original")
            .drop("position")
        )

    def ranked_candidates(self) -> DataFrame:
        """Return the candidates with their ``pool_position`` among all eligible employees. Requires a full sort."""
        return (
            rank_rows(self.eligible, ["site_id"], _reliability_order(), "pool_position")
            .withColumn(
                "shortlisted", F.col("pool_position") <= F.col("shortlist_length")
            )
            .filter("shortlisted OR is_original")
        )
