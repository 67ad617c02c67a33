"""Recalibrating scores by isotonic regression, which minimises the weighted log loss."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.functions.aggregates import to_aliased_columns
from comeback.modelling.metrics import POSITIVE_WEIGHT
from comeback.operators.joins import lookup_join
from comeback.sources.scratch import materialize

_NUM_BINS = 1024
_BIN_EXPR = f"int(result * {_NUM_BINS})"


def calibrate(
    scored: DataFrame, group_col: str, positive_weight: float = POSITIVE_WEIGHT
) -> DataFrame:
    """Add a ``calibrated`` score in [0, 1] using per-group isotonic regression on ``result``.

    The step function is fitted on rows with a ``label``. Scores between steps use the preceding
    step, and scores below the first step use the first. Groups without labels get null. The pool
    adjacent violators algorithm (PAVA) can merge blocks in any order, so it runs within range
    partitions first and then on the few remaining blocks of each group.
    """

    def pool_adjacent_violators(table: pa.Table) -> pa.Table:
        table = table.sort_by("result")
        counts = zip(
            table["returned"].to_pylist(), table["lost"].to_pylist(), strict=True
        )
        blocks: list[tuple[int, int, int]] = []
        for start_index, (positives, negatives) in enumerate(counts):
            while blocks and blocks[-1][1] * negatives >= positives * blocks[-1][2]:
                start_index, prev_positives, prev_negatives = blocks.pop()
                positives = positives + prev_positives
                negatives = negatives + prev_negatives
            blocks.append((start_index, positives, negatives))
        start_indices, positives, negatives = map(pa.array, zip(*blocks, strict=True))
        block_starts = table.select([group_col, "result"]).take(start_indices)
        return block_starts.append_column("returned", positives).append_column(
            "lost", negatives
        )

    count_exprs = {"returned": "count_if(label = 1)", "lost": "count_if(label = 0)"}
    label_counts = (
        scored.filter("label IS NOT NULL")
        .groupBy(group_col, "result")
        .agg(*to_aliased_columns(count_exprs))
    )
    schema = ", ".join(map(" ".join, label_counts.dtypes))
    partitioned = label_counts.repartitionByRange(group_col, "result").withColumn(
        "range", F.spark_partition_id()
    )
    blocks = partitioned.groupBy(group_col, "range").applyInArrow(
        pool_adjacent_violators, schema
    )
    over_clause = f"OVER (PARTITION BY {group_col} ORDER BY result)"
    steps = (
        blocks.groupBy(group_col)
        .applyInArrow(pool_adjacent_violators, schema)
        .selectExpr(
            group_col,
            f"IF(row_number() {over_clause} = 1, 0, result) AS result",
            f"lead(result, 1, 1 + 0.5D / {_NUM_BINS}) {over_clause} AS below",
            f"{positive_weight}D * returned / ({positive_weight}D * returned + lost) AS calibrated",
        )
    )
    # Explode each step into the bins it overlaps to turn the range join into an equi-join.
    binned_steps = steps.selectExpr(
        "*", f"explode(sequence({_BIN_EXPR}, int(below * {_NUM_BINS}))) AS cell"
    )
    binned_steps = materialize(binned_steps.withColumnRenamed("result", "least"))
    joined = lookup_join(
        scored.withColumn("cell", F.expr(_BIN_EXPR)), binned_steps, [group_col, "cell"]
    )
    calibrated = joined.filter("(least <= result AND result < below) IS NOT FALSE")
    return calibrated.select(*scored.columns, "calibrated")
