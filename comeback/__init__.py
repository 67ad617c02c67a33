"""Customer repurchase analytics on Apache Spark, from raw order lines to repurchase predictions."""
