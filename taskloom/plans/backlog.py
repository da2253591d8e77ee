"""Assign a full backlog across each site's entire workforce, for sites of any size.

A cross join of tasks and employees would grow quadratically. Instead, each *team* is partitioned round-robin
into *cells*, with tasks ordered by descending duration and employees by descending remaining capacity, so that
every cell is a representative sample of the team. Cells are scored and searched in parallel.

1. A site that fits in one cell is a single team. In a larger site, each department is a team.
2. Unassigned tasks are repartitioned across the whole site until none fits any employee's remaining capacity.
3. If assigned tasks use up the capacity that an unassigned task needs, a larger site is replanned from scratch
   with its long tasks first. The new plan is kept if it places more tasks.
4. In the larger sites, employees are randomly repartitioned into new cells along with their tasks and the
   unassigned ones, and every cell is replanned. This repeats as long as it places another task or
   lowers the site's objective significantly.
5. Any capacity this frees is filled with unassigned tasks as in step 2.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskloom.functions.arithmetic import finite
from taskloom.functions.columns import alias_columns
from taskloom.operators.features import derive_features
from taskloom.operators.joins import SkewedJoinLookup
from taskloom.operators.ordering import rank_rows, running_total
from taskloom.parallel import (
    map_concurrently,
    run_concurrently,
    repartition_across_cores,
)
from taskloom.plans import pricing
from taskloom.plans.comparison import with_objective
from taskloom.plans.rules import PlanningRules, ObjectiveWeights
from taskloom.plans.search import NO_ROOM, SLACK, placed_pairs, search_units
from taskloom.prediction.frame import DelayPredictor
from taskloom.schema import START_FEATURES, TEXT_FEATURES
from taskloom.sources.workspace import materialize

# Stop a cell's search after the first attempt without improvement. Further attempts are not worth their runtime.
CELL_SEARCH_PATIENCE = 1
# A site is replanned in new cells until a pass improves its objective by less than this fraction.
MIN_PASS_IMPROVEMENT = 0.005

_MINUTES_COLUMN = "estimated_time_minutes"
_TASK_KEYS = ["site_id", "task_id"]
_EMPLOYEE_KEYS = ["site_id", "employee_id"]
_TEAM_KEYS = ["site_id", "team"]
_CELL_KEYS = [*_TEAM_KEYS, "cell"]
_PLACEMENT_COLUMNS = [
    *_TASK_KEYS,
    "employee_id",
    "predicted_delay_risk",
    "estimated_cost",
    "assigned_minutes",
]
PLACEMENT_SCHEMA = (
    "site_id BIGINT, task_id STRING, employee_id STRING, "
    "predicted_delay_risk DOUBLE, estimated_cost DOUBLE, assigned_minutes DOUBLE"
)

# Scores and searches the task-employee pairs in each cell. The flag indicates an existing plan to improve.
_SearchFn = Callable[[DataFrame, bool], DataFrame]


@dataclass(frozen=True)
class CellSize:
    """Maximum tasks and employees per cell. Larger cells give slightly better plans but generate more pairs."""

    tasks: int = 128
    employees: int = 64


def prepare_open_tasks(open_tasks: DataFrame, typical_minutes: float) -> DataFrame:
    """Derive features for batch or streaming open tasks, replacing invalid estimates with ``typical_minutes``."""
    minutes = F.coalesce(finite(F.col(_MINUTES_COLUMN)), F.lit(typical_minutes)).alias(
        _MINUTES_COLUMN
    )
    return derive_features(open_tasks, START_FEATURES).select(
        *_TASK_KEYS, *TEXT_FEATURES, minutes, *START_FEATURES
    )


def count_tasks_by_minutes(tasks: DataFrame) -> DataFrame:
    """Count tasks per site and estimated duration. Site targets need no other task data."""
    return tasks.groupBy("site_id", _MINUTES_COLUMN).agg(F.count("*").alias("tasks"))


def _aggregate_demand(counts: DataFrame) -> DataFrame:
    """Compute ``pricing.demand_aggregates`` columns and ``median`` minutes per site from ``count_tasks_by_minutes``."""
    minutes = F.col(_MINUTES_COLUMN)
    task_count = F.col("tasks")
    aggregates = alias_columns(
        task_count=F.sum(task_count),
        total_task_minutes=F.sum(minutes * task_count),
        shortest=F.min(minutes),
        longest=F.max(minutes),
    )
    site_demand = SkewedJoinLookup(
        counts.groupBy("site_id").agg(*aggregates), ["site_id"]
    )
    midpoint_offset = 2 * F.col("so_far") - F.col("task_count")
    lower_median = F.min(F.when(midpoint_offset >= 0, minutes))
    upper_median = F.min(F.when(midpoint_offset > 0, minutes))
    cumulative_counts = site_demand.attach_to(
        running_total(counts, ["site_id"], [_MINUTES_COLUMN], task_count, "so_far")
    )
    return cumulative_counts.groupBy(site_demand.table.columns).agg(
        (lower_median / 2 + upper_median / 2).alias("median")
    )


def build_staff_capacity(
    tasks: DataFrame, workforce: DataFrame, rules: PlanningRules = PlanningRules()
) -> DataFrame:
    """Return all employees at sites that have tasks, with the targets and capacities for those tasks.

    ``room`` is the remaining capacity in minutes, ``slots`` the remaining number of tasks and ``surplus`` the load
    above the target. Use ``apply_placements`` to update them.
    """
    return build_staff_capacity_from_counts(
        count_tasks_by_minutes(tasks), workforce, rules
    )


def build_staff_capacity_from_counts(
    counts: DataFrame, workforce: DataFrame, rules: PlanningRules = PlanningRules()
) -> DataFrame:
    """Compute the same result as ``build_staff_capacity`` from the output of ``count_tasks_by_minutes``."""
    candidates = pricing.select_candidate_columns(workforce)
    supply = candidates.groupBy("site_id").agg(*pricing.supply_aggregates())
    sites = pricing.with_targets(
        _aggregate_demand(counts).join(supply, "site_id"), rules.tasks_per_employee
    )
    targets = SkewedJoinLookup(
        sites.select("site_id", *pricing.TARGET_COLUMNS), ["site_id"]
    )
    return pricing.with_headroom(pricing.with_capacity(targets.attach_to(candidates)))


def aggregate_placement_loads(placements: DataFrame) -> DataFrame:
    """Return the total ``minutes`` and task count (``held``) for each employee with placements."""
    return placements.groupBy(_EMPLOYEE_KEYS).agg(
        *alias_columns(minutes=F.sum("assigned_minutes"), held=F.count("*"))
    )


def apply_placements(staff: DataFrame, placements: DataFrame) -> DataFrame:
    """Update each employee's ``room``, ``slots`` and ``surplus`` to account for the placed tasks."""
    return apply_loads(staff, aggregate_placement_loads(placements))


def apply_loads(staff: DataFrame, loads: DataFrame) -> DataFrame:
    """Update each employee's ``room``, ``slots`` and ``surplus`` from the output of ``aggregate_placement_loads``."""
    minutes = F.coalesce("minutes", F.lit(0.0))
    headroom = {
        "room": F.greatest(F.col("room") - minutes, F.lit(0.0)),
        "slots": F.col("slots") - F.coalesce("held", F.lit(0)),
        "surplus": F.col("surplus") + minutes,
    }
    return (
        staff.join(loads, _EMPLOYEE_KEYS, "left")
        .withColumns(headroom)
        .drop("minutes", "held")
    )


def _layout(
    tasks: DataFrame, staff: DataFrame, size: CellSize, fit_longest: bool
) -> DataFrame:
    """Compute each team's number of ``cells`` and ``seats`` (the number of cells each employee is split across).

    Employees have multiple seats only when there are too few of them to staff every cell. ``fit_longest`` caps the
    seat count so that the longest task still fits a seat of the employee with the most remaining capacity.
    """
    demand = tasks.groupBy(_TEAM_KEYS).agg(
        F.count("*").alias("task_count"), F.max(_MINUTES_COLUMN).alias("longest")
    )
    supply = staff.groupBy(_TEAM_KEYS).agg(
        F.count("*").alias("head_count"), F.max("room").alias("most_room")
    )
    num_cells = F.ceil(
        F.greatest(
            F.col("task_count") / size.tasks, F.col("head_count") / size.employees
        )
    )
    num_seats = F.least(
        F.ceil(num_cells * (size.employees // 2) / F.col("head_count")), num_cells
    )
    if fit_longest:
        # Add a 0.1% margin so that rounding errors cannot leave a seat slightly too small.
        min_seat_minutes = 1.001 * F.col("longest")
        num_seats = F.least(
            num_seats,
            F.when(
                min_seat_minutes > 0, F.floor(F.col("most_room") / min_seat_minutes)
            ),
        )
    return demand.join(supply, _TEAM_KEYS).select(
        *_TEAM_KEYS,
        *alias_columns(cells=num_cells, seats=F.greatest(num_seats, F.lit(1))),
    )


def _split_into_seats(staff: DataFrame) -> DataFrame:
    """Explode employees into one row per seat with its ``cell``. Requires ``position`` and the team layout columns.

    An employee's ``slots``, ``room`` and ``surplus`` are divided between their seats, so no assignment within one
    cell can exceed their limits. Rotating the seats by position spreads the first, larger seats across all cells.
    """
    employee_index = F.col("position") - 1
    seat = F.col("seat")
    num_seats = F.col("seats")
    slots = F.col("slots")
    seat_slots = F.ceil((slots - seat) / num_seats)
    seat_columns = {
        "cell": (employee_index * num_seats + (employee_index + seat) % num_seats)
        % F.col("cells"),
        "room": F.col("room") * (seat_slots / slots),
        "surplus": F.col("surplus") * (seat_slots / slots),
        "slots": seat_slots,
    }
    exploded_staff = staff.withColumn(
        "seat", F.explode(F.sequence(F.lit(0), F.least(num_seats, slots) - 1))
    )
    return exploded_staff.withColumns(seat_columns).drop(
        "position", "cells", "seats", "seat"
    )


def _as_single_team(rows: DataFrame) -> DataFrame:
    return rows.withColumn("team", F.lit(""))


def _join_within_cells(tasks: DataFrame, seats: DataFrame) -> DataFrame:
    # Use a sort-merge join instead of a broadcast so the pairs stay partitioned by cell for the search.
    return repartition_across_cores(tasks, *_CELL_KEYS).join(
        repartition_across_cores(seats, *_CELL_KEYS).hint("merge"), _CELL_KEYS
    )


def _partition_into_cells(
    tasks: DataFrame, staff: DataFrame, size: CellSize, fit_longest: bool
) -> DataFrame:
    """Partition tasks and staff round-robin into cells and return the task-employee pairs within each cell.

    The first cell contains both the team's longest task and its employee with the most remaining capacity. With
    ``fit_longest``, at least one task is therefore placed whenever the longest task fits any employee.
    """
    layout, ranked_tasks, ranked_staff = run_concurrently(
        tasks.sparkSession,
        lambda: SkewedJoinLookup(_layout(tasks, staff, size, fit_longest), _TEAM_KEYS),
        lambda: rank_rows(tasks, _TEAM_KEYS, [F.desc(_MINUTES_COLUMN), "task_id"]),
        lambda: rank_rows(
            staff, _TEAM_KEYS, [F.desc("room"), "surplus", "employee_id"]
        ),
    )
    cell = (F.col("position") - 1) % F.col("cells")
    cell_tasks = layout.attach_to(ranked_tasks).select(
        *tasks.columns, cell.alias("cell")
    )
    return _join_within_cells(
        cell_tasks, _split_into_seats(layout.attach_to(ranked_staff))
    )


def _repartition_into_cells(
    tasks: DataFrame,
    unassigned_tasks: DataFrame,
    staff: DataFrame,
    placements: DataFrame,
    layout: SkewedJoinLookup,
    seed: int,
) -> DataFrame:
    """Randomly repartition the layout's sites into cells and return the pairs. ``is_original`` marks current assignments.

    Each seat gets an even share of the employee's remaining ``room``, ``slots`` and ``surplus``, with the load of its
    own tasks released. The seats' imbalances initially sum to the employee's and bound it from above afterwards, so
    any improvement in a cell also improves the site. ``unassigned_tasks`` have no assignee and go to random cells.
    """
    assigned_tasks = tasks.join(
        placements.select(*_TASK_KEYS, "employee_id"), _TASK_KEYS
    )
    staff = apply_placements(staff, placements)
    assigned_tasks = layout.attach_to(assigned_tasks).withColumn(
        "seat", F.pmod(F.xxhash64("task_id", F.lit(seed)), "seats")
    )
    seat_loads = assigned_tasks.groupBy(*_EMPLOYEE_KEYS, "seat").agg(
        *alias_columns(own_minutes=F.sum(_MINUTES_COLUMN), own_tasks=F.count("*"))
    )

    shuffled_staff = rank_rows(
        layout.attach_to(staff),
        _TEAM_KEYS,
        [F.xxhash64("employee_id", F.lit(seed)), "employee_id"],
    )
    seat = F.col("seat")
    num_seats = F.col("seats")
    assigned_minutes = F.coalesce("own_minutes", F.lit(0.0))
    seat_columns = {
        "cell": ((F.col("position") - 1) * num_seats + seat) % F.col("cells"),
        "room": F.col("room") / num_seats + assigned_minutes,
        "surplus": F.col("surplus") / num_seats - assigned_minutes,
        "slots": F.ceil((F.col("slots") - seat) / num_seats)
        + F.coalesce("own_tasks", F.lit(0)),
    }
    exploded_staff = shuffled_staff.withColumn(
        "seat", F.explode(F.sequence(F.lit(0), num_seats - 1))
    )
    cell_seats = materialize(
        exploded_staff.join(seat_loads, [*_EMPLOYEE_KEYS, "seat"], "left").withColumns(
            seat_columns
        )
    )
    assigned_cell_tasks = assigned_tasks.join(
        cell_seats.select(*_EMPLOYEE_KEYS, "seat", "cell"), [*_EMPLOYEE_KEYS, "seat"]
    )
    assigned_cell_tasks = assigned_cell_tasks.select(
        *tasks.columns, "team", "cell", F.col("employee_id").alias("holder")
    )
    random_cell = F.pmod(F.xxhash64("task_id", F.lit(seed)), "cells").alias("cell")
    unassigned_cell_tasks = layout.attach_to(unassigned_tasks).select(
        *tasks.columns, "team", random_cell
    )
    pairs = _join_within_cells(
        assigned_cell_tasks.unionByName(
            unassigned_cell_tasks, allowMissingColumns=True
        ),
        cell_seats,
    )
    return pairs.withColumn(
        "is_original", F.col("employee_id").eqNullSafe(F.col("holder"))
    )


def _find_sites_with_capacity(
    unassigned_tasks: DataFrame, available_staff: DataFrame
) -> DataFrame:
    """Return sites where some task fits an employee, with the shortest task duration and largest remaining capacity."""
    min_duration = unassigned_tasks.groupBy("site_id").agg(
        F.min(_MINUTES_COLUMN).alias("shortest")
    )
    max_capacity = available_staff.groupBy("site_id").agg(
        F.max("room").alias("most_room")
    )
    return min_duration.join(max_capacity, "site_id").filter(
        F.col("shortest") <= F.col("most_room") + SLACK
    )


def _fill_remaining_capacity(
    tasks: DataFrame,
    staff: DataFrame,
    placements: DataFrame,
    search: _SearchFn,
    size: CellSize,
) -> DataFrame:
    """Extend ``placements`` until no unassigned task fits. Each pass processes only sites that still have capacity."""
    unassigned_tasks, available_staff, placement_batches = tasks, staff, [placements]
    while True:
        remaining = (
            unassigned_tasks.join(placements, _TASK_KEYS, "left_anti"),
            apply_placements(available_staff, placements).filter("slots > 0"),
        )
        sites = SkewedJoinLookup(_find_sites_with_capacity(*remaining), ["site_id"])
        if sites.table.isEmpty():
            return reduce(DataFrame.unionByName, placement_batches)
        unassigned_tasks, available_staff = map_concurrently(
            tasks.sparkSession,
            lambda rows: materialize(sites.attach_to(rows)),
            remaining,
        )
        eligible_tasks = _as_single_team(
            unassigned_tasks.filter(
                F.col(_MINUTES_COLUMN) <= F.col("most_room") + SLACK
            )
        )
        eligible_staff = _as_single_team(
            available_staff.filter(F.col("shortest") <= F.col("room") + SLACK)
        )
        unassigned_tasks, available_staff, eligible_tasks, eligible_staff = (
            rows.drop("shortest", "most_room")
            for rows in (
                unassigned_tasks,
                available_staff,
                eligible_tasks,
                eligible_staff,
            )
        )
        search_results = search(
            _partition_into_cells(
                eligible_tasks, eligible_staff, size, fit_longest=True
            ),
            False,
        )
        placements = materialize(
            placed_pairs(search_results).select(_PLACEMENT_COLUMNS)
        )
        placement_batches.append(placements)


def _place_tasks(
    tasks: DataFrame,
    staff: DataFrame,
    large_sites: SkewedJoinLookup,
    search: _SearchFn,
    size: CellSize,
) -> DataFrame:
    """Place tasks until no employee has capacity for the rest. Large sites are first planned by department."""

    def with_team(rows: DataFrame, department_column: str) -> DataFrame:
        team = (
            F.when(F.isnotnull("cells"), F.col(department_column))
            .otherwise("")
            .alias("team")
        )
        return (
            large_sites.attach_to(rows, "left")
            .select(*rows.columns, team)
            .dropna(subset="team")
        )

    pairs = _partition_into_cells(
        with_team(tasks, "department"),
        with_team(staff, "primary_department"),
        size,
        fit_longest=False,
    )
    return _fill_remaining_capacity(
        tasks,
        staff,
        materialize(placed_pairs(search(pairs, False)).select(_PLACEMENT_COLUMNS)),
        search,
        size,
    )


def _find_blocked_tasks(
    tasks: DataFrame, staff: DataFrame, placements: DataFrame, sites: SkewedJoinLookup
) -> DataFrame:
    """Return the unassigned tasks at ``sites`` that would fit an employee if no other tasks were placed."""
    max_capacity = SkewedJoinLookup(
        staff.groupBy("site_id").agg(F.max("room").alias("most_room")), ["site_id"]
    )
    unassigned_tasks = max_capacity.attach_to(
        sites.attach_to(tasks, "left_semi").join(placements, _TASK_KEYS, "left_anti")
    )
    return materialize(
        unassigned_tasks.filter(
            F.col(_MINUTES_COLUMN) <= F.col("most_room") + SLACK
        ).select(tasks.columns)
    )


def _replan_blocked_sites(
    tasks: DataFrame,
    staff: DataFrame,
    placements: DataFrame,
    sites: SkewedJoinLookup,
    search: _SearchFn,
    size: CellSize,
) -> DataFrame:
    """Replan sites with blocked tasks from scratch, repeating while that places more tasks.

    Tasks at least as long as the site's shortest blocked task are placed first. Replanning within cells cannot
    achieve this when employees have multiple seats, because each cell sees only part of their capacity.
    """
    while not (
        blocked_tasks := _find_blocked_tasks(tasks, staff, placements, sites)
    ).isEmpty():
        blocked_sites = SkewedJoinLookup(
            blocked_tasks.groupBy("site_id").agg(
                F.min(_MINUTES_COLUMN).alias("shortest")
            ),
            ["site_id"],
        )
        site_tasks, site_staff, old_placements = (
            blocked_sites.attach_to(rows, "left_semi")
            for rows in (tasks, staff, placements)
        )
        long_tasks = (
            blocked_sites.attach_to(tasks)
            .filter(F.col(_MINUTES_COLUMN) >= F.col("shortest"))
            .drop("shortest")
        )
        long_placements = _fill_remaining_capacity(
            long_tasks, site_staff, placements.limit(0), search, size
        )
        remaining = (
            site_tasks.join(long_placements, _TASK_KEYS, "left_anti"),
            apply_placements(site_staff, long_placements).filter("slots > 0"),
        )
        new_placements = long_placements.unionByName(
            _place_tasks(
                *map_concurrently(tasks.sparkSession, materialize, remaining),
                sites,
                search,
                size,
            )
        )

        new_counts, old_counts = (
            rows.groupBy("site_id").count() for rows in (new_placements, old_placements)
        )
        counts = new_counts.join(
            old_counts.withColumnRenamed("count", "earlier"), "site_id"
        )
        sites = SkewedJoinLookup(
            sites.table.join(counts.filter("count > earlier"), "site_id", "left_semi"),
            ["site_id"],
        )
        unchanged_placements = sites.attach_to(placements, "left_anti")
        placements = materialize(
            unchanged_placements.unionByName(
                sites.attach_to(new_placements, "left_semi")
            )
        )
    return placements


def _improve(
    tasks: DataFrame,
    staff: DataFrame,
    placements: DataFrame,
    sites: SkewedJoinLookup,
    search: _SearchFn,
) -> DataFrame:
    """Repeatedly replan sites in new random cells. A site converges once a pass places no more tasks and gains little."""
    converged_batches = []
    blocked_tasks = _find_blocked_tasks(tasks, staff, placements, sites)
    while not sites.table.isEmpty():
        converged_batches.append(sites.attach_to(placements, "left_anti"))
        unassigned_tasks = blocked_tasks.join(placements, _TASK_KEYS, "left_anti")
        pairs = _repartition_into_cells(
            tasks,
            unassigned_tasks,
            staff,
            sites.attach_to(placements, "left_semi"),
            sites,
            seed=len(converged_batches),
        )
        search_results = materialize(search(pairs, True))
        net_gain = F.sum("gain") - MIN_PASS_IMPROVEMENT * F.abs(F.sum("objective"))
        improving_sites = (
            search_results.groupBy("site_id")
            .agg(net_gain.alias("net"))
            .filter(F.col("net") > SLACK)
        )
        placements = search_results.filter(F.col("outcome") != NO_ROOM).select(
            _PLACEMENT_COLUMNS
        )
        sites = SkewedJoinLookup(
            sites.table.join(improving_sites, "site_id", "left_semi"), ["site_id"]
        )
    return reduce(DataFrame.unionByName, converged_batches, placements)


def place_backlog(
    tasks: DataFrame,
    staff: DataFrame,
    predictor: DelayPredictor,
    weights: ObjectiveWeights = ObjectiveWeights(),
    size: CellSize = CellSize(),
) -> DataFrame:
    """Assign tasks within staff capacity and return *placements*: each placed task's employee, minutes, risk and cost."""
    objective_columns = {
        "price": pricing.pair_objective_term(weights),
        "balance_price": pricing.imbalance_penalty_per_minute(weights),
    }

    def search(pairs: DataFrame, replan: bool) -> DataFrame:
        scored_pairs = pricing.with_risk(
            pricing.with_cost(pairs), predictor
        ).withColumns(objective_columns)
        return search_units(
            scored_pairs,
            _CELL_KEYS,
            whole_units=False,
            patience=CELL_SEARCH_PATIENCE,
            replan=replan,
        )

    staff = materialize(staff.filter("slots > 0"))
    layout = _layout(
        _as_single_team(tasks), _as_single_team(staff), size, fit_longest=False
    )
    large_sites = SkewedJoinLookup(layout.filter("cells > 1"), ["site_id"])
    placements = _place_tasks(tasks, staff, large_sites, search, size)
    if large_sites.table.isEmpty():
        return placements
    # Single-cell sites are final, so filter them out to avoid scanning and joining their rows in later passes.
    small_site_placements = large_sites.attach_to(placements, "left_anti")
    tasks, staff, placements = map_concurrently(
        tasks.sparkSession,
        lambda rows: materialize(large_sites.attach_to(rows, "left_semi")),
        (tasks, staff, placements),
    )
    placements = _replan_blocked_sites(
        tasks, staff, placements, large_sites, search, size
    )
    placements = _improve(tasks, staff, placements, large_sites, search)
    return small_site_placements.unionByName(
        _fill_remaining_capacity(tasks, staff, placements, search, size)
    )


def with_placements(tasks: DataFrame, placements: DataFrame) -> DataFrame:
    """Return one row per task with its estimate and placement columns, which are null for unplaced tasks."""
    task_estimates = tasks.select("task_id", "site_id", _MINUTES_COLUMN)
    return task_estimates.join(
        placements.drop("assigned_minutes"), ["task_id", "site_id"], "left"
    )


def summarize_site_outcomes(
    tasks: DataFrame,
    staff: DataFrame,
    placements: DataFrame,
    weights: ObjectiveWeights = ObjectiveWeights(),
) -> DataFrame:
    """Return each site's open, placed and unplaced task counts and its objective (null if it has no employees)."""
    task_totals = (
        with_placements(tasks, placements)
        .groupBy("site_id")
        .agg(
            F.count("*").alias("open_tasks"),
            F.count("employee_id").alias("placed_tasks"),
            F.count_if(F.isnull("employee_id")).alias("unplaced_tasks"),
            F.sum("predicted_delay_risk").alias("total_risk"),
            F.sum("estimated_cost").alias("total_cost"),
        )
    )
    staff_totals = (
        apply_placements(staff, placements)
        .groupBy("site_id", "max_cost", "balance_scale")
        .agg(
            F.count("*").alias("employees"), F.sum(F.abs("surplus")).alias("imbalance")
        )
    )
    totals = task_totals.join(staff_totals, "site_id", "left").fillna(
        0, ["employees", "total_risk", "total_cost"]
    )
    return with_objective(totals, weights)
