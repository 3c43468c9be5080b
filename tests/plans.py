"""Helpers for inspecting executed Spark plans."""

from pyspark.sql import functions as F

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}

# Lower the AQE size thresholds so that small test datasets are treated like large tables.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def sum_shuffle_metric(df, column, metric="shuffleRecordsWritten"):
    """Execute ``df`` and sum ``metric`` over the shuffle exchanges that include ``column``. AQE must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            total += node.metrics().apply(metric).value()
    return total


def largest_partition_share(df):
    """Return the fraction of rows in the largest output partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)
