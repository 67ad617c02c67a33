"""Out-of-time validation: train on an earlier snapshot and score a later one."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame

from comeback.features import names
from comeback.features.encoding import Dictionaries, model_input
from comeback.features.labels import label_customers
from comeback.features.table import FeatureParts, aggregate_features
from comeback.modelling.boosting import RepurchaseModel
from comeback.modelling.metrics import loss_by
from comeback.operators.concurrency import run_concurrently
from comeback.settings import BOOSTING, BoostingConfig
from comeback.sources.scratch import materialize

log = logging.getLogger(__name__)

BACKTEST_CUTOFFS = (date(2013, 7, 4), date(2013, 10, 2))
HORIZON_DAYS = 90
_FEATURES = (*names.CUSTOMER, *names.ITEM)


def backtest(
    order_lines: DataFrame,
    cutoffs: Sequence[date] = BACKTEST_CUTOFFS,
    horizon_days: int = HORIZON_DAYS,
    boosting_config: BoostingConfig = BOOSTING,
) -> DataFrame:
    """Return the repurchase label and prediction for each cutoff and customer known by then.

    The label indicates a repurchase within the horizon. Each model is trained on the snapshot one
    horizon earlier, so its labels are complete by the cutoff. A snapshot used for both scoring and
    training is built only once. Embedding features are excluded. Logs the loss for each cutoff.
    """
    spark = order_lines.sparkSession
    horizon = timedelta(horizon_days)

    def build_snapshot(day: date) -> FeatureParts:
        return aggregate_features(
            order_lines, day, label_customers(order_lines, day, horizon_days)
        )

    snapshot_dates = sorted({*cutoffs, *(cutoff - horizon for cutoff in cutoffs)})
    features = run_concurrently(
        spark, *(partial(build_snapshot, day) for day in snapshot_dates)
    )
    snapshots = dict(zip(snapshot_dates, features, strict=True))

    def train_and_score(cutoff: date) -> DataFrame:
        train = snapshots[cutoff - horizon]
        test = snapshots[cutoff]
        dictionaries = Dictionaries.fit(train.customers)
        train_df = materialize(model_input(train.table(), dictionaries, _FEATURES))
        model = RepurchaseModel.fit(train_df, boosting_config, _FEATURES)
        scored = model.score(model_input(test.table(), dictionaries, _FEATURES))
        return materialize(scored.selectExpr(f"DATE '{cutoff}' AS cutoff", "*"))

    scored_dfs = run_concurrently(
        spark, *(partial(train_and_score, cutoff) for cutoff in cutoffs)
    )
    predictions = reduce(DataFrame.unionByName, scored_dfs)
    for row in sorted(loss_by(predictions, "cutoff").collect()):
        log.info("weighted log loss at %s: %.6f", row.cutoff, row.loss)
    return predictions
