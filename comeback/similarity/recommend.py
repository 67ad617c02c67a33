"""Item-to-item recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.functions.aggregates import to_aliased_columns
from comeback.operators.gathering import per_key
from comeback.operators.joins import lookup_join
from comeback.operators.ranking import top_per_group

NUM_RECOMMENDATIONS = 10


def recommend(
    purchases: DataFrame, neighbours: DataFrame, limit: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each customer's top unpurchased items, ranked by similarity to their purchases.

    An item's ``score`` is the sum of its cosines to its ``supporting_items``: the purchased items
    that have it as a neighbour. Scores equal to nine decimal places are ordered by ascending id.
    Neighbours are shuffled as one array per item and exploded only in the task that ranks them.
    """
    neighbour_lists = neighbours.groupBy("goods_id").agg(
        F.expr("collect_list(struct(neighbour_id AS goods_id, cosine)) AS suggested")
    )
    aggregations = {
        "score": "sum(cosine)",
        "supporting_items": "count(cosine)",
        "mentions": "count(*)",
    }
    order_by = [F.round("score", 9).desc(), "goods_id"]
    # Purchases are added with a null cosine, so the same aggregation also detects purchased items.
    purchased_item_expr = "array(struct(goods_id, double(NULL) AS cosine))"

    def rank_candidates(baskets: DataFrame) -> DataFrame:
        candidates = (
            baskets.selectExpr(
                "customer_id",
                f"inline(concat({purchased_item_expr}, nvl(suggested, array())))",
            )
            .groupBy("customer_id", "goods_id")
            .agg(*to_aliased_columns(aggregations))
            .filter("mentions = supporting_items")
        )
        return top_per_group(candidates, "customer_id", order_by, limit)

    recommendations = per_key(
        lookup_join(purchases, neighbour_lists, "goods_id"),
        "customer_id",
        rank_candidates,
    )
    return recommendations.select(
        "customer_id", "rank", "goods_id", "score", "supporting_items"
    )
