"""Customer features, updated incrementally as the order log changes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from comeback.features.customers import build_customer_features
from comeback.incremental.histories import CustomerHistories
from comeback.incremental.order_log import OrderLog
from comeback.settings import CUTOFFS
from comeback.sources.scratch import materialize, scratch_scope
from comeback.sources.versioned import VersionedTable

TRACKED_FEATURES = (
    "count",
    "user_order_day",
    "father_order_count",
    "freq_goods",
    "monthly_price_mean",
)


class CustomerFeatureStore:
    """Feature store whose version matches the order log version it was computed from.

    A refresh determines the pending work by comparing the two versions, so it is idempotent,
    resumable and can cover multiple change batches at once.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feature_names: Sequence[str] = TRACKED_FEATURES,
        cutoff: date = CUTOFFS.score,
    ) -> None:
        self.table = VersionedTable(spark, root, ["customer_id"])
        self.names = feature_names
        self.histories = CustomerHistories(
            spark, f"{root}/lines", cutoff, True, feature_names
        )

    def refresh(self, order_log: OrderLog) -> None:
        """Build all features on the first run; later, upsert or delete only affected customers."""
        # Finish any interrupted refresh first, since its lines are already stored.
        for target_version in (self.histories.raw.version(), order_log.lines.version()):
            current_version = self.table.version()
            if target_version is not None and target_version != current_version:
                with scratch_scope(self.table.spark):
                    self._advance(order_log, current_version, target_version)

    def _advance(
        self, order_log: OrderLog, from_version: int | None, to_version: int
    ) -> None:
        if from_version is None:
            affected = None
            history = self.histories.start(order_log.lines.read(to_version), to_version)
        else:
            new_rows, old_rows = order_log.moved_rows(from_version, to_version)
            affected, history = self.histories.update(
                new_rows, materialize(old_rows), to_version
            )
        self.table.write(
            build_customer_features(history, self.names), to_version, clear=affected
        )
