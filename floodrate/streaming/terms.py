"""State store for streamed policy terms, partitioned so that each micro-batch reads only its join candidates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month, when
from pyspark.sql.types import IntegerType, StructField, StructType

from floodrate.plans.changes.terms import BASE_YEAR
from floodrate.sources.batches import BATCH_COLUMN, AppendTable
from floodrate.sources.paths import join_path

COMPACTION_INTERVAL = 32


class TermStateStore:
    """Policy terms partitioned by ``slot``: the inception month, negated for base-year terms.

    Matching terms have slots of opposite sign, which allows partition pruning. Policies renew on their anniversary, so
    a week of input reads few partitions, and later-year terms never scan other later-year terms. Each group of
    ``merge_every`` batches is compacted once to limit the number of files read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge_every: int = COMPACTION_INTERVAL,
    ):
        schema = StructType([*schema, StructField("slot", IntegerType())])
        self._recent = AppendTable(
            spark, join_path(path, "recent"), schema, folders=["slot"]
        )
        self._merged = AppendTable(
            spark, join_path(path, "merged"), schema, folders=["slot"]
        )
        self._merge_every = merge_every

    def add(self, terms: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch of ``terms`` idempotently and return the stored rows."""
        slot = month("originalNBDate") * when(
            col("policy_year") == BASE_YEAR, -1
        ).otherwise(1)
        self._recent.append(terms.withColumn("slot", slot), batch_id)
        if (batch_id + 1) % self._merge_every == 0:
            terms_to_compact = self._recent.read(
                range(batch_id + 1 - self._merge_every, batch_id + 1)
            )
            self._merged.append(
                terms_to_compact.drop(BATCH_COLUMN), batch_id // self._merge_every
            )
        return self._recent.read([batch_id]).drop(BATCH_COLUMN)

    def partners(self, new_terms: DataFrame, batch_id: int) -> DataFrame:
        """Return join candidates for ``new_terms``: terms stored before ``batch_id`` under the negated slots."""
        slots = [-slot for (slot,) in new_terms.select("slot").distinct().collect()]
        num_compactions = batch_id // self._merge_every
        recent = self._recent.read(range(num_compactions * self._merge_every, batch_id))
        return (
            self._merged.read(range(num_compactions))
            .unionByName(recent)
            .filter(col("slot").isin(slots))
            .drop(BATCH_COLUMN)
        )
