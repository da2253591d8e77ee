"""Monitoring of model predictions against actual outcomes over a seven-day sliding window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from taskloom.operators.features import derive_features
from taskloom.prediction.frame import DelayPredictor
from taskloom.prediction.metrics import confusion_aggregates, rounded_probability
from taskloom.schema import LABEL, START_FEATURES
from taskloom.sources.deliveries import deduplicate_deliveries
from taskloom.streaming.sinks import UpsertTable, for_each_batch


class ModelMonitor:
    """Tracks confusion counts, delay rate and mean probability over seven-day windows starting at each midnight.

    Messages are scored before deduplication, so only four small columns are shuffled.
    There is no watermark: a late message still updates all seven of its windows.
    """

    def __init__(self, messages: DataFrame, predictor: DelayPredictor, output_dir: str):
        scored_df = predictor.score(derive_features(messages, [LABEL, *START_FEATURES]))
        outcomes_df = deduplicate_deliveries(
            scored_df.select("message_id", "sent_at", LABEL, "delay_probability"),
            "message_id",
        )
        windowed_df = outcomes_df.groupBy(F.window("sent_at", "7 days", "1 day")).agg(
            F.col("window.start").cast("date").alias("period_start"),
            F.count("*").alias("message_count"),
            *confusion_aggregates(rounded_probability() > 0.5),
            F.avg(LABEL).alias("delay_rate"),
            F.avg("delay_probability").alias("mean_probability"),
        )
        self.periods = windowed_df.drop("window")
        self.folder = output_dir
        self.table = UpsertTable(
            messages.sparkSession,
            f"{output_dir}/periods",
            self.periods.schema,
            ["period_start"],
        )

    def writer(self) -> DataStreamWriter:
        """Return a stream writer that upserts the windows updated by each micro-batch."""
        return for_each_batch(self.periods, self.folder, self.table.upsert).outputMode(
            "update"
        )

    def read(self) -> DataFrame:
        """Return one row of metrics per non-empty window."""
        return self.table.read()
