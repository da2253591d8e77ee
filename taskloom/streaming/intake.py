"""Append-only ingestion streams for uploaded files, scoring requests and prepared messages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from taskloom.operators.features import derive_features
from taskloom.prediction.frame import DelayPredictor
from taskloom.prediction.metrics import rounded_probability
from taskloom.sources import uploads
from taskloom.sources.deliveries import deduplicate_deliveries
from taskloom.sources.requests import invalid_requests, parse_requests
from taskloom.streaming.sinks import FanOutSink


def build_upload_ingestion(files: DataFrame, output_dir: str) -> FanOutSink:
    """Build a sink that loads uploads into ``raw_tasks``, with a ``ledger`` and file and record quarantine tables."""
    outputs = {
        "raw_tasks": uploads.extract_task_rows,
        "ledger": uploads.build_upload_ledger,
        "rejected_files": uploads.rejected_files,
        "overlong_records": uploads.overlong_records,
    }
    return FanOutSink(uploads.parse_uploads(files), output_dir, outputs)


def build_request_scoring(
    deliveries: DataFrame, predictor: DelayPredictor, output_dir: str
) -> FanOutSink:
    """Build a sink that deduplicates requests and routes them to ``predictions`` or ``invalid_requests``."""

    def score_valid_requests(requests_df: DataFrame) -> DataFrame:
        predicted_class = (
            (rounded_probability() >= 0.5).cast("int").alias("predicted_class")
        )
        scored_df = predictor.score(requests_df.filter("is_valid"))
        return scored_df.select(
            "request_id",
            "requested_at",
            "task_id",
            "delay_probability",
            predicted_class,
        )

    requests_df = parse_requests(deduplicate_deliveries(deliveries, "request_id"))
    return FanOutSink(
        requests_df,
        output_dir,
        {"predictions": score_valid_requests, "invalid_requests": invalid_requests},
    )


class PreparedMessages:
    """Writes deduplicated, cleaned messages and their derived features to Spark's exactly-once file sink."""

    def __init__(self, messages: DataFrame, output_dir: str):
        self.prepared = derive_features(deduplicate_deliveries(messages, "message_id"))
        self.folder = output_dir

    def writer(self) -> DataStreamWriter:
        """Return a stream writer that appends messages as they arrive."""
        sink_options = {
            "path": f"{self.folder}/prepared_messages",
            "checkpointLocation": f"{self.folder}/checkpoint",
        }
        return self.prepared.writeStream.format("parquet").options(**sink_options)

    def read(self) -> DataFrame:
        """Return the messages written so far."""
        return self.prepared.sparkSession.read.schema(self.prepared.schema).parquet(
            f"{self.folder}/prepared_messages"
        )
