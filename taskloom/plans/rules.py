"""The parameters of assignment planning."""

from dataclasses import dataclass

# What is added to the predicted risk of a pairing: per unit of the employee's delay rate, per unit
# of their load relative to the site's highest, and for a task from another department.
RISK_PER_DELAY_RATE = 0.20
RISK_PER_RELATIVE_LOAD = 0.05
RISK_OUTSIDE_DEPARTMENT = 0.05

# Base capacity is the larger of these multiples of an even share of the work and of the median task.
CAPACITY_PER_EVEN_SHARE = 1.6
CAPACITY_PER_MEDIAN_TASK = 2.5
# Everyone gets this fraction on top of the base, less the second figure per unit of delay rate.
CAPACITY_BONUS_RATE = 0.15
CAPACITY_BONUS_PENALTY_PER_DELAY_RATE = 0.10

# An employee counts as overloaded above this multiple of the target load.
OVERLOAD_FACTOR = 1.15

# The scenario names of the original assignment and of the plan that is compared with it.
BEFORE, AFTER = "Before", "After"


@dataclass(frozen=True)
class ObjectiveWeights:
    """How much delay risk, cost and workload imbalance count in a plan's objective."""

    risk: float = 0.60
    cost: float = 0.15
    balance: float = 0.25


@dataclass(frozen=True)
class PlanningRules:
    """The size and constraints of a reassignment study.

    ``shortlist_size`` is no cap: the tasks' original employees are always candidates.
    ``tasks_per_employee`` rises where the tasks would not fit otherwise; ``None`` lifts the limit.
    A site's study is searched as a whole inside one task, so sizes above ``max_study_size`` are refused.
    """

    task_count: int = 25
    shortlist_size: int = 12
    tasks_per_employee: int | None = 4
    within_departments: bool = False
    max_study_size: int = 1000

    def __post_init__(self):
        if self.task_count < 1 or self.shortlist_size < 0:
            raise ValueError(
                "A study needs at least one task and a shortlist size that is not negative."
            )
        if max(self.task_count, self.shortlist_size) > self.max_study_size:
            raise ValueError(
                f"A study is limited to a size of {self.max_study_size}; plan more tasks as a backlog."
            )


PRIORITY_SCENARIOS = {
    "default": ObjectiveWeights(),
    "risk_first": ObjectiveWeights(risk=0.90, cost=0.05, balance=0.05),
    "cost_first": ObjectiveWeights(risk=0.20, cost=0.60, balance=0.20),
    "balance_first": ObjectiveWeights(risk=0.20, cost=0.20, balance=0.60),
}
