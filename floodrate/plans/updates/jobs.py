"""Jobs that apply later releases to stored tables. Each is safe to rerun after an interruption."""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from floodrate.plans.updates.stores import PolicyStore, TractSummaryStore
from floodrate.plans.updates.study import CostChangeStudy
from floodrate.plans.updates.versions import version_history
from floodrate.schemas import POLICY_UPDATES
from floodrate.sources.paths import join_path
from floodrate.sources.sinks import write_parquet
from floodrate.sources.tables import read_validated_parquet, read_policies


def merge_updates(
    spark: SparkSession, policies_path: str, updates_path: str, output_dir: str
) -> DataFrame:
    """Merge corrections, late-reported terms and withdrawals into the stored policy table.

    The table is created from ``policies_path`` on the first run. Updates without an id go to ``updates_without_id``.
    Returns the current records as stored.
    """
    updates = read_validated_parquet(spark, updates_path, POLICY_UPDATES)
    store = PolicyStore(spark, output_dir)
    store.create(read_policies(spark, policies_path))
    store.merge(updates)
    return store.read()


def publish_version_history(
    spark: SparkSession, policies_path: str, updates_path: str, output_dir: str
) -> DataFrame:
    """Store every published version of each policy record, so that a study can be reproduced as of any release.

    Writes and returns ``policy_history``, with all policy columns, overwriting any existing output.
    """
    history = version_history(
        read_policies(spark, policies_path),
        read_validated_parquet(spark, updates_path, POLICY_UPDATES),
    )
    return write_parquet(history, join_path(output_dir, "policy_history"))


def refresh_summary(
    spark: SparkSession,
    policies_path: str,
    updates_path: str,
    output_dir: str,
    batches: int = 3,
) -> DataFrame:
    """Incrementally refresh the stored tract rate summary, updating only the affected groups.

    The summary is created from ``policies_path`` on the first run. The updates are applied in arrival order, split
    into ``batches`` equal time intervals. Returns the summary as stored.
    """
    updates = read_validated_parquet(spark, updates_path, POLICY_UPDATES)
    store = TractSummaryStore(spark, output_dir)
    store.create(read_policies(spark, policies_path))
    for batch in split_by_arrival_time(updates, batches):
        store.apply(batch)
    return store.read()


def restate_study(
    spark: SparkSession, policies_path: str, updates_path: str, output_dir: str
) -> DataFrame:
    """Apply corrections and withdrawals to the stored cost change study.

    The study is created from ``policies_path`` on the first run. Each run adds an edition to ``pairs`` and
    ``change_histograms``. Returns the pairs that differ from the original study's.
    """
    updates = read_validated_parquet(spark, updates_path, POLICY_UPDATES)
    study = CostChangeStudy(spark, output_dir)
    study.create(read_policies(spark, policies_path))
    study.apply(updates)
    return study.restatements()


def split_by_arrival_time(updates: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split updates into at most ``max_batches`` consecutive ``received_at`` ranges, which allow Parquet pruning."""
    if max_batches < 1:
        raise ValueError("There must be at least one batch")
    received_at = col("received_at").cast("timestamp_ntz")
    earliest, latest = updates.agg(F.min(received_at), F.max(received_at)).first()
    if earliest is None:
        return []
    boundaries = sorted(
        {
            earliest + (latest - earliest) * index / max_batches
            for index in range(1, max_batches)
        }
        - {earliest}
    )
    at_or_after = [
        lit(True),
        *(
            received_at >= lit(ts.isoformat()).cast("timestamp_ntz")
            for ts in boundaries
        ),
        lit(False),
    ]
    return [
        updates.filter(start & ~end) for start, end in itertools.pairwise(at_or_after)
    ]
