from tidytill.scale.skew import SAMPLE_SETTING

# Disable automatic broadcast joins and sample every row, so even small tables trigger salting and
# hot-key splitting. The time zone observes DST, which must not shift any wall-clock timestamp.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
    SAMPLE_SETTING: "1.0",
}


def new_session(spark, conf):
    """Create an isolated session on the same SparkContext, so config and temp views do not leak."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total number of shuffle records written."""
    df = df.select("*")
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return total
