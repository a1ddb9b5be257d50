"""Append-only registry of training runs and their models."""

from collections.abc import Mapping
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from viewmill.operators.frames import create_literal_df

RUN_RECORD_SCHEMA = """
    run_id string, job string, started_at timestamp_ntz, parameters map<string, string>,
    metrics map<string, double>, model_location string
"""


class TrainingRun:
    """A single run of a training job, stored in its own folder under ``registry``."""

    def __init__(self, spark: SparkSession, registry: str, job: str):
        self.spark = spark
        self.job = job
        self.started_at = datetime.now(timezone.utc).replace(tzinfo=None)
        self.run_id = f"{self.started_at:%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"
        self.folder = f"{registry}/{self.run_id}"

    def save_model(self, model: PipelineModel) -> str:
        """Save the run's model and return its location."""
        location = f"{self.folder}/model"
        model.save(location)
        return location

    def record(
        self,
        parameters: Mapping[str, object],
        metrics: Mapping[str, float | None],
        model_location: str | None = None,
    ) -> None:
        """Append a record of parameters and metrics. Tuning runs append one per configuration."""
        string_params = {name: str(value) for name, value in parameters.items()}
        row = (
            self.run_id,
            self.job,
            self.started_at,
            string_params,
            dict(metrics),
            model_location,
        )
        record_df = create_literal_df(self.spark, [row], RUN_RECORD_SCHEMA)
        record_df.write.mode("append").parquet(f"{self.folder}/records")


def read_run_records(spark: SparkSession, registry: str) -> DataFrame:
    """Read the records of all runs in ``registry``."""
    return spark.read.schema(RUN_RECORD_SCHEMA).parquet(f"{registry}/*/records")
