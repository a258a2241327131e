"""Jobs that ingest and process CSV deliveries of users and actions.

A delivery is read from the CSV files in ``csv_dir``. If that is not set, it is read from the
``user_csv_lines`` and ``session_csv_lines`` tables in ``data_dir``, which hold one row per CSV
line. ``user_columns`` overrides the default user schema with a DDL string such as
``"id string, ..."``, excluding the label column.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripcast import preset
from tripcast.boosting.settings import BoostSettings
from tripcast.operators.encoding import Vocabulary
from tripcast.operators.features import FeatureTable, build_features
from tripcast.operators.layout import FeatureLayout
from tripcast.operators.ranking import explode_ranking
from tripcast.operators.upsert import upsert
from tripcast.plans.training import train_destination_model
from tripcast.plans.users import load_all_users
from tripcast.plans.workspace import Workspace
from tripcast.sources import files
from tripcast.sources.csv_lines import (
    SESSION_CSV,
    USER_CSV,
    CsvFormat,
    build_user_format,
)
from tripcast.sources.csv_table import CsvTable, CsvBatch
from tripcast.sources.digests import digest, compute_table_digest
from tripcast.sources.files import resolve_output_dir
from tripcast.sources.tables import read_validated_table, read_table


@dataclass(frozen=True)
class CsvInput:
    """The user and session CSV files of a single delivery."""

    spark: SparkSession
    data_dir: str
    csv_dir: str | None
    user_columns: str | None = None

    @property
    def users(self) -> CsvFormat:
        """The CSV format of the user files."""
        return (
            build_user_format(StructType.fromDDL(self.user_columns))
            if self.user_columns
            else USER_CSV
        )

    @property
    def digest(self) -> str:
        """A hash of the delivery's file names and contents."""
        return digest([batch.files for _, batch in self._both])

    def survey(self, kind: CsvFormat) -> CsvBatch:
        """Return the batch of input files for the given CSV format."""
        if self.csv_dir:
            return CsvBatch.of_folder(self.spark, self.csv_dir, kind.file_pattern)
        return CsvBatch.of_lines(
            read_table(self.spark, self.data_dir, f"{kind.name}_csv_lines")
        )

    def load(
        self, kind: CsvFormat, output_root: str, delivery: CsvBatch | None = None
    ) -> CsvTable:
        """Append the files of the given CSV format to their table under ``output_root``."""
        table = CsvTable(self.spark, f"{output_root}/{kind.name}s", kind)
        table.load(delivery or self.survey(kind))
        return table

    def load_both(self, root: str) -> list[DataFrame]:
        """Load this delivery under ``root`` and return only its accepted user and session rows."""
        tables = [
            self.load(kind, f"{root}/loaded/{self.digest}", batch)
            for kind, batch in self._both
        ]
        return [table.rows.read().drop("file_name", "line_no") for table in tables]

    def store_features(
        self, workspace: Workspace, vocabulary: Vocabulary | None = None
    ) -> FeatureTable:
        """Build and store the delivery's features.

        Fails if the feature version was already built from different files.
        """
        holidays = read_validated_table(self.spark, self.data_dir, "holiday_calendar")

        def build() -> FeatureTable:
            config = replace(preset.FEATURES, carry=("line_id",), repeated_ids=True)
            return build_features(
                *self.load_both(workspace.root), config, holidays, vocabulary
            )

        input_digest = digest(
            [self.digest, self.user_columns, compute_table_digest(holidays)]
        )
        return workspace.store_features(build, {"csv": input_digest})

    @cached_property
    def _both(self) -> list[tuple[CsvFormat, CsvBatch]]:
        return [(kind, self.survey(kind)) for kind in (self.users, SESSION_CSV)]


def load_user_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    user_columns: str | None = None,
) -> DataFrame:
    """Load user CSV files into a typed table, quarantining invalid lines.

    Returns each line's validation status and parsed fields. A file is skipped only if one with
    the same name and content was already loaded.
    """
    csv_input = CsvInput(spark, data_dir, csv_dir, user_columns)
    return csv_input.load(
        csv_input.users, resolve_output_dir(spark, output_dir, "user-csv")
    ).verdicts()


def load_session_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load session CSV files into a typed table, quarantining invalid lines.

    Returns each line's validation status and parsed fields. A file is skipped only if one with
    the same name and content was already loaded.
    """
    output_root = resolve_output_dir(spark, output_dir, "session-csv")
    return CsvInput(spark, data_dir, csv_dir).load(SESSION_CSV, output_root).verdicts()


def ingest_csv_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: str | None = None,
    file_pattern: str = "*.csv{,.gz,.bz2}",
    delivery: str | None = None,
) -> DataFrame:
    """Append the CSV files in ``data_dir`` to the ``ingested`` table and return that table.

    ``columns`` is a DDL schema, defaulting to the session schema; each file's header determines
    the column order. A file with an invalid header is rejected entirely while the others load.
    Rows are tagged with ``delivery``, which defaults to the directory name. Re-ingesting a
    delivery is idempotent.
    """
    schema = StructType.fromDDL(columns) if columns else SESSION_CSV.schema
    csv_format = CsvFormat("delivered", file_pattern, schema, len(schema))
    table = CsvTable(
        spark, f"{resolve_output_dir(spark, output_dir, 'csv')}/ingested", csv_format
    )
    delivery_name = delivery or data_dir.rstrip("/").rpartition("/")[2]
    table.load(
        CsvBatch.of_folder(spark, data_dir, file_pattern), delivery_name, strict=False
    )
    return table.rows.read()


def upsert_csv_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Upsert CSV user profiles into the users table, keeping the last line for each id.

    Each run publishes ``merges/<number>`` with a full ``users`` snapshot and the ``rejected``
    lines, including every line of a file with an invalid header. The merge target is the latest
    snapshot, or the user tables in ``data_dir`` on the first run.
    """
    merges_dir = f"{resolve_output_dir(spark, output_dir, 'users')}/merges"
    versions = files.list_published_names(spark, merges_dir)
    if versions:
        existing_users = spark.read.parquet(f"{merges_dir}/{versions[-1]}/users").drop(
            "line_id", "change"
        )
    else:
        existing_users = load_all_users(spark, data_dir)
    batch = CsvInput(spark, data_dir, csv_dir).survey(USER_CSV)
    lines = batch.judged_lines(USER_CSV, batch.files, first_id=1)
    merged_users = upsert(
        existing_users,
        USER_CSV.accepted_rows(lines).filter(F.col("id") != ""),
        "id",
        "line_id",
    )
    version_path = f"{merges_dir}/{len(versions) + 1:06d}"
    with files.publish(spark, version_path) as staging_dir:
        merged_users.write.parquet(f"{staging_dir}/users")
        USER_CSV.rejected_lines(lines).write.parquet(f"{staging_dir}/rejected")
    return spark.read.schema(merged_users.schema).parquet(f"{version_path}/users")


def build_feature_tables_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    user_columns: str | None = None,
    feature_version: str = preset.FEATURE_VERSION,
) -> DataFrame:
    """Build and store a delivery's features, with one row per accepted user line in the cohort."""
    workspace = Workspace(
        spark, resolve_output_dir(spark, output_dir, "csv-features"), feature_version
    )
    return (
        CsvInput(spark, data_dir, csv_dir, user_columns)
        .store_features(workspace)
        .listed()
    )


def run_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    user_columns: str | None = None,
    feature_version: str = preset.FEATURE_VERSION,
    model_version: str = preset.MODEL_VERSION,
    settings: BoostSettings = BoostSettings(),
    k: int = preset.TOP_K,
) -> DataFrame:
    """Run the pipeline from CSV ingestion to submission and return each test line's ranking.

    Stages share state only through their published outputs in ``output_dir``. After an
    interruption, the same call resumes from the last completed stage or boosting round.
    """
    output_root = resolve_output_dir(spark, output_dir, "csv-submission")
    workspace = Workspace(spark, output_root, feature_version, model_version)
    CsvInput(spark, data_dir, csv_dir, user_columns).store_features(workspace)
    workspace.train(settings)
    return explode_ranking(
        workspace.submit(k), ["line_id", "id"], "country", "probability"
    )


def csv_to_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Write the feature tables first, then resume the pipeline with ``run_delivery``."""
    output_root = resolve_output_dir(spark, output_dir, "csv-submission")
    CsvInput(spark, data_dir, csv_dir).store_features(Workspace(spark, output_root))
    return run_delivery(spark, data_dir, output_root, csv_dir, settings=settings)


def rank_delivery_with_trained_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    delivery: str | None = None,
    model_version: str = preset.MODEL_VERSION,
    k: int = preset.TOP_K,
) -> DataFrame:
    """Rank countries for a delivery's unlabelled users with the model trained on existing users.

    The delivery is encoded with the model's vocabulary, without refitting. The model is trained
    first only if it is missing from ``output_dir``. The default delivery name is derived from a
    hash of the input files and the model version.
    """
    output_root = resolve_output_dir(spark, output_dir, "delivery-ranking")
    csv_input = CsvInput(spark, data_dir, csv_dir)
    delivery = delivery or f"delivery_{digest([csv_input.digest, model_version])}"
    workspace = Workspace(spark, output_root, delivery, model_version)
    if not files.exists(spark, workspace.model_path):
        train_destination_model(
            spark, data_dir, output_root, model_version=model_version
        )
    vocabulary = FeatureLayout.load(spark, workspace.model_path).vocabulary
    csv_input.store_features(workspace, vocabulary)
    ranking = workspace.submit(k, name=f"{model_version}_{delivery}")
    return explode_ranking(ranking, ["line_id", "id"], "country", "probability")
