"""Streaming assignment of open tasks to employees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from taskloom.operators.joins import SkewedJoinLookup
from taskloom.parallel import run_concurrently
from taskloom.plans import backlog
from taskloom.prediction.frame import DelayPredictor
from taskloom.sources.workspace import materialize
from taskloom.streaming.sinks import BatchTable, UpsertTable, for_each_batch

_TASK_KEY = ["site_id", "task_id"]
_TASK_COUNTS_SCHEMA = "site_id BIGINT, estimated_time_minutes DOUBLE, tasks BIGINT"
_EMPLOYEE_LOADS_SCHEMA = (
    "site_id BIGINT, employee_id STRING, minutes DOUBLE, held BIGINT"
)


def _sum_by_key(
    table: UpsertTable, previous_df: DataFrame, delta_df: DataFrame
) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in table.columns if name not in table.key)
    return previous_df.unionByName(delta_df).groupBy(table.key).agg(*sums)


class Dispatcher:
    """Assigns each micro-batch of queued tasks to employees without changing existing placements.

    A site's targets and capacities are derived from all tasks it has received so far. If an employee's
    capacity drops below their current load, they are assigned no more minutes. A task that nobody has
    capacity for stays pending and is retried in the site's next batch. Duplicate tasks are ignored.

    Employee loads, per-site task counts by duration and pending tasks are persisted between batches,
    so that earlier placements are never reprocessed.
    """

    def __init__(
        self,
        tasks: DataFrame,
        workforce: DataFrame,
        predictor: DelayPredictor,
        output_dir: str,
    ):
        spark = tasks.sparkSession
        self.tasks = tasks
        self.workforce = workforce
        self.predictor = predictor
        self.folder = output_dir
        self.arrivals = UpsertTable(
            spark, f"{output_dir}/arrivals", tasks.schema, _TASK_KEY
        )
        self.placements = BatchTable(
            spark,
            f"{output_dir}/placements",
            StructType.fromDDL(backlog.PLACEMENT_SCHEMA),
        )

        def create_state_table(
            name: str, schema: StructType, key: str, live: str = "true"
        ) -> UpsertTable:
            return UpsertTable(
                spark,
                f"{output_dir}/{name}",
                schema,
                ["site_id", key],
                live,
                ["site_id"],
            )

        self.counts = create_state_table(
            "counts", StructType.fromDDL(_TASK_COUNTS_SCHEMA), "estimated_time_minutes"
        )
        self.loads = create_state_table(
            "loads", StructType.fromDDL(_EMPLOYEE_LOADS_SCHEMA), "employee_id"
        )
        self.waiting = create_state_table(
            "waiting",
            StructType([*tasks.schema]).add("waits", "boolean"),
            "task_id",
            "waits",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Assign the new and pending tasks of every site in the micro-batch."""
        seen_df = self.arrivals.read(
            before=batch_id, matching=batch_df.select(_TASK_KEY)
        )
        new_df = self.arrivals.upsert(
            batch_df.dropDuplicates(_TASK_KEY).join(seen_df, _TASK_KEY, "left_anti"),
            batch_id,
        )
        site_lookup = SkewedJoinLookup(
            batch_df.select("site_id").distinct(), ["site_id"]
        )

        def read_state(table: UpsertTable) -> DataFrame:
            return table.read(before=batch_id, matching=site_lookup.table)

        def update_counts() -> DataFrame:
            return self.counts.upsert(
                _sum_by_key(
                    self.counts,
                    read_state(self.counts),
                    backlog.count_tasks_by_minutes(new_df),
                ),
                batch_id,
            )

        counts_df, loads_df, queue_df = run_concurrently(
            batch_df.sparkSession,
            update_counts,
            lambda: materialize(read_state(self.loads)),
            lambda: materialize(
                new_df.unionByName(read_state(self.waiting).drop("waits"))
            ),
        )
        staff_df = backlog.apply_loads(
            backlog.build_staff_capacity_from_counts(
                counts_df, site_lookup.attach_to(self.workforce)
            ),
            loads_df,
        )
        placed_df = self.placements.write(
            backlog.place_backlog(queue_df, staff_df, self.predictor), batch_id
        )
        dequeued_df = placed_df.select(*_TASK_KEY, F.lit(False).alias("waits"))
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.loads.upsert(
                _sum_by_key(
                    self.loads, loads_df, backlog.aggregate_placement_loads(placed_df)
                ),
                batch_id,
            ),
            lambda: self.waiting.upsert(
                queue_df.join(dequeued_df, _TASK_KEY, "left").fillna({"waits": True}),
                batch_id,
            ),
        )

    def writer(self) -> DataStreamWriter:
        """Return a stream writer that assigns tasks as they arrive."""
        return for_each_batch(self.tasks, self.folder, self.apply)

    def read(self) -> DataFrame:
        """Return all received tasks with their employee, risk, cost and placement batch (null if unassigned)."""
        placements_df = self.placements.read().withColumnRenamed(
            "batch", "placed_in_batch"
        )
        return backlog.with_placements(self.arrivals.read(), placements_df)
