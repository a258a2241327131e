"""Jobs that incrementally update stored features and rankings with late-arriving actions."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast import preset
from tripcast.operators.incremental import MeasureStore
from tripcast.operators.measures import Latest
from tripcast.operators.ranking import explode_ranking
from tripcast.plans.scoring import load_saved_model
from tripcast.plans.users import USER_TABLES, load_cohort_users, load_unlabelled_users
from tripcast.sources.commits import UpsertTable
from tripcast.sources.digests import digest, compute_listing_digest, sum_row_hashes
from tripcast.sources.files import (
    checkpoint,
    record_or_verify_lineage,
    resolve_output_dir,
    read_json,
)
from tripcast.sources.tables import read_table

_EXPORT = "export"


def merge_late_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving actions into the stored session measures, oldest delivery day first.

    The job is idempotent: each (day, file) pair is merged once, so it can be rerun after an
    interruption or when new files arrive, even for a day already processed. It fails if previously
    merged rows were modified. Returns every modelled user's measures and last delivery day.
    """
    measures = (*preset.SESSION_MEASURES, Latest("last_delivery", "delivered_on"))
    path = f"{resolve_output_dir(spark, output_dir, 'late-sessions')}/session_features"
    record_or_verify_lineage(
        spark,
        f"{path}/export.json",
        compute_listing_digest(spark, data_dir, ["sessions"]),
    )
    store = MeasureStore(
        spark, path, "id", measures, members=load_cohort_users(spark, data_dir)
    )
    sessions = read_table(spark, data_dir, "sessions").withColumnRenamed(
        "user_id", "id"
    )
    store.absorb(
        _EXPORT,
        sessions.withColumn("delivered_on", F.lit(None).cast("date")),
        enrol=True,
    )

    late_sessions = read_table(spark, data_dir, "late_sessions")
    checksum_expr = sum_row_hashes(late_sessions.columns)
    late_sessions = late_sessions.withColumn("file", F.col("_metadata.file_name"))
    delivered_parts = defaultdict(set)
    for day, file_name, checksum in (
        late_sessions.groupBy("delivered_on", "file").agg(checksum_expr).collect()
    ):
        delivered_parts[str(day)].add((file_name, int(checksum)))
    merged_parts = defaultdict(set)
    for batch_name in store.batch_names()[1:]:
        manifest = read_json(spark, f"{path}/deliveries/{batch_name}.json")
        merged_parts[manifest["day"]].update(map(tuple, manifest["parts"]))

    for day in sorted(delivered_parts):
        if new_parts := _find_unmerged_parts(
            day, delivered_parts[day], merged_parts[day]
        ):
            batch_name = f"delivery-{day}-{digest(new_parts)}"
            record_or_verify_lineage(
                spark,
                f"{path}/deliveries/{batch_name}.json",
                {"day": day, "parts": new_parts},
            )
            is_new = (F.col("delivered_on") == day) & F.col("file").isin(
                [f for f, _ in new_parts]
            )
            store.absorb(
                batch_name,
                late_sessions.filter(is_new).withColumnRenamed("user_id", "id"),
            )
    return store.read()


def rerank_after_late_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    k: int = preset.TOP_K,
) -> DataFrame:
    """Rescore only the unlabelled users with late actions, and update ``published_rankings``.

    Each stored ranking notes the late rows behind it, so a later run rescores just the users
    whose late rows have changed. Another model, export or user table is refused. Returns the
    rankings of all users with late actions, beside the ones they had before any.
    """
    model = load_saved_model(spark, data_dir, model_path)
    users = load_unlabelled_users(spark, data_dir)
    sessions = read_table(spark, data_dir, "sessions")
    path = f"{resolve_output_dir(spark, output_dir, 'rerank')}/published_rankings"
    input_digest = compute_listing_digest(spark, data_dir, [*USER_TABLES, "sessions"])
    record_or_verify_lineage(
        spark,
        f"{path}/origin.json",
        {"model": model.digest, "inputs": input_digest, "list_length": k},
    )
    rankings = UpsertTable(spark, path, ["id"])
    passthrough_columns = ["id", "late_rows"]
    if _EXPORT not in rankings.commit_names():
        initial_users = users.withColumn("late_rows", F.lit(None).cast("string"))
        rankings.commit(
            _EXPORT,
            model.rank(model.measure(initial_users, sessions), passthrough_columns, k),
        )

    late_sessions = read_table(spark, data_dir, "late_sessions").drop("delivered_on")
    checksums = (
        late_sessions.groupBy("user_id")
        .agg(sum_row_hashes(late_sessions.columns).cast("string"))
        .toDF("id", "now")
    )
    stale_rankings = (
        rankings.read().join(checksums, "id", "left").filter("NOT late_rows <=> now")
    )
    affected_users = checkpoint(
        users.join(stale_rankings.select("id", "now").toDF(*passthrough_columns), "id")
    )
    if not affected_users.isEmpty():
        updates = model.rank(
            model.measure(affected_users, sessions.unionByName(late_sessions)),
            passthrough_columns,
            k,
        )
        rankings.commit(f"late-{len(rankings.commit_names())}", updates)

    original_rankings = rankings.read_commit(_EXPORT).select(
        "id", F.col("top_labels").alias("before")
    )
    comparison = (
        rankings.read()
        .filter("late_rows IS NOT NULL")
        .join(original_rankings, "id", "left")
    )
    previous_country = F.get("before", F.col("rank") - 1)
    return explode_ranking(
        comparison, ["id", "before"], "country", "probability"
    ).select(
        "id",
        "rank",
        previous_country.alias("previous_country"),
        "country",
        "probability",
        (~previous_country.eqNullSafe(F.col("country"))).alias("changed"),
    )


def _find_unmerged_parts(
    day: str, delivered: set[tuple[str, int]], merged: set[tuple[str, int]]
) -> list[list]:
    """Return the (file name, checksum) pairs for a day that have not been merged yet."""
    added = delivered - merged
    removed = merged - delivered
    if added and removed:
        if sum(checksum for _, checksum in added) != sum(
            checksum for _, checksum in removed
        ):
            raise ValueError(
                f"the merged rows of {day} were changed; add rows in new files only"
            )
        return []
    return sorted(map(list, added))
