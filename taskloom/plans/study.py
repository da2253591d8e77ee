"""Build the reassignment study from each site's latest tasks and candidate employees.

Selection limits each site to ``task_count`` tasks, with the shortlist and the original assignees as
candidates: by default at most 25 tasks and 50 candidates, regardless of site size. Each site's problem
therefore fits in one small row, and task-candidate pairs are generated by exploding it instead of joining.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.functions.columns import explode_rows
from taskloom.operators.joins import SkewedJoinLookup
from taskloom.parallel import repartition_across_cores
from taskloom.plans import pricing, workforce
from taskloom.plans.rules import AFTER, BEFORE, PlanningRules
from taskloom.plans.selection import Selection


def _unnest(sites: DataFrame, array_column: str) -> DataFrame:
    return sites.select("*", F.inline(array_column)).drop(array_column)


def explode_candidates(sites: DataFrame) -> DataFrame:
    """Explode ``candidates`` and add each candidate's capacity. The input must include the site target columns."""
    return pricing.with_capacity(_unnest(sites, "candidates"))


def _enforce_department_match(sites: DataFrame) -> DataFrame:
    """Require department matches at sites with a matching pair, and scale cost by the most expensive such pair."""

    def get_max_matching_cost(task: Column) -> Column:
        matching_candidates = F.filter(
            "candidates",
            lambda candidate: candidate["primary_department"] == task["department"],
        )
        rates = matching_candidates["average_cost_per_minute"]
        return F.array_max(
            F.transform(rates, lambda rate: rate * task["estimated_time_minutes"])
        )

    sites_with_match_cost = sites.withColumn(
        "dearest_match", F.array_max(F.transform("tasks", get_max_matching_cost))
    )
    return sites_with_match_cost.withColumns(
        {
            "compatibility_enforced": F.isnotnull("dearest_match"),
            "max_cost": F.coalesce("dearest_match", "max_cost"),
        }
    )


def _with_moves(sites: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add ``moves``, a per-site map from ``task_id`` to ``employee_id`` built from ``assignments``."""
    moves = F.map_from_entries(F.collect_list(F.struct("task_id", "employee_id")))
    return sites.join(
        assignments.groupBy("site_id").agg(moves.alias("moves")), "site_id", "left"
    )


@dataclass(frozen=True)
class Study:
    """One assignment problem per site.

    ``sites`` has one row per site with the ``tasks`` and ``candidates`` arrays, the target columns, and
    ``compatibility_enforced``, which is false if the rules allow all pairs or no pair matches on department.
    """

    sites: SkewedJoinLookup

    @classmethod
    def from_history(
        cls, history: DataFrame, rules: PlanningRules = PlanningRules()
    ) -> "Study":
        """Build and materialize the study for every site in the prepared task history."""
        selection = Selection.from_history(history, rules)
        typical_rates = workforce.typical_cost_rates(selection.profiles, history)
        candidates = workforce.with_cost_rates(
            selection.candidates().join(typical_rates, "site_id", "left")
        )
        candidate_array = F.sort_array(
            F.collect_list(F.struct(*pricing.CANDIDATE_COLUMNS))
        )
        candidate_pools = (
            pricing.select_candidate_columns(candidates)
            .groupBy("site_id")
            .agg(*pricing.supply_aggregates(), candidate_array.alias("candidates"))
        )
        sites = pricing.with_targets(
            candidate_pools.join(selection.sites, "site_id"), rules.tasks_per_employee
        )
        if rules.within_departments:
            sites = _enforce_department_match(sites)
        else:
            sites = sites.withColumn("compatibility_enforced", F.lit(False))
        columns = (
            "site_id",
            *pricing.TARGET_COLUMNS,
            "compatibility_enforced",
            "tasks",
            "candidates",
        )
        return cls(SkewedJoinLookup(sites.select(*columns), ["site_id"]))

    @property
    def targets(self) -> DataFrame:
        """One row per site with its target load, scaling factors and limits."""
        return self.sites.table.drop("tasks", "candidates")

    @property
    def tasks(self) -> DataFrame:
        """One row per selected task, with its ``original_employee_id``."""
        return self.sites.table.select("site_id", F.inline("tasks"))

    @property
    def candidates(self) -> DataFrame:
        """One row per candidate, with their capacity and their site's targets."""
        return explode_candidates(self.sites.table.drop("tasks"))

    def pairs(
        self, allowed_only: bool = True, plan: DataFrame | None = None
    ) -> DataFrame:
        """Return each site's task-candidate pairs with their cost and an ``is_allowed`` flag.

        Sites are repartitioned before being exploded, so the pairs are never shuffled.
        Passing a ``plan`` (``site_id``, ``task_id``, ``employee_id``) adds each task's ``planned_employee_id``.
        """
        sites = (
            self.sites.table if plan is None else _with_moves(self.sites.table, plan)
        )
        pairs = pricing.with_cost(
            _unnest(
                explode_candidates(repartition_across_cores(sites, "site_id")), "tasks"
            )
        )
        if plan is not None:
            pairs = pairs.withColumn(
                "planned_employee_id", F.try_element_at("moves", "task_id")
            ).drop("moves")
        flagged_pairs = pairs.withColumn(
            "is_allowed", F.col("department_match") | ~F.col("compatibility_enforced")
        )
        return flagged_pairs.filter("is_allowed") if allowed_only else flagged_pairs

    def chosen_pairs(self, reassignments: DataFrame | None = None) -> DataFrame:
        """Return the original assignment's pairs with their cost, labelled with ``scenario`` "Before".

        ``reassignments`` (``site_id``, ``task_id``, ``employee_id``) moves selected tasks to other candidates.
        If provided, the pairs of the updated assignment are also returned, labelled "After".
        """
        tasks = _unnest(self.sites.table, "tasks")
        original_assignee = F.col("original_employee_id")
        scenarios = [{"scenario": BEFORE, "choice": original_assignee}]
        if reassignments is not None:
            tasks = _unnest(_with_moves(self.sites.table, reassignments), "tasks")
            scenarios.append(
                {
                    "scenario": AFTER,
                    "choice": F.coalesce(
                        F.try_element_at("moves", "task_id"), original_assignee
                    ),
                }
            )
        assigned_candidate = F.filter(
            "candidates", lambda candidate: candidate["employee_id"] == F.col("choice")
        )
        assignments = tasks.select("*", explode_rows(*scenarios)).withColumn(
            "candidates", assigned_candidate
        )
        return pricing.with_cost(explode_candidates(assignments))
