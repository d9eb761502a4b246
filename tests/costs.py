"""Collect job I/O and shuffle metrics from the Spark status store."""

from contextlib import contextmanager
from types import SimpleNamespace


@contextmanager
def measured(spark):
    """Count the rows ``read`` and ``written`` in the block, and those read by its ``largest_task``.

    ``shuffled_bytes`` is the total shuffle write across all stages, and ``largest_partition`` is
    the maximum number of shuffle records read by a single task.
    """
    sc = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()
    store = sc.statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def run_marker_stage():
        spark.range(1).collect()
        sc.listenerBus().waitUntilEmpty()
        return store.jobsList(None).head().stageIds().head()

    start_id = run_marker_stage()
    yield metrics
    tracker = spark.sparkContext.statusTracker()
    stage_ids = [
        n for n in range(start_id + 1, run_marker_stage()) if tracker.getStageInfo(n)
    ]
    stages = [store.lastStageAttempt(n) for n in stage_ids]
    tasks = [
        task.taskMetrics()
        for n in stage_ids
        for task in as_list(store.taskList(n, 0, 10**6))
    ]
    metrics.read = sum(stage.inputRecords() for stage in stages)
    metrics.written = sum(stage.outputRecords() for stage in stages)
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.largest_task = max(
        task.get().inputMetrics().recordsRead()
        + task.get().shuffleReadMetrics().recordsRead()
        for task in tasks
        if task.isDefined()
    )
    metrics.largest_partition = max(
        task.get().shuffleReadMetrics().recordsRead()
        for task in tasks
        if task.isDefined()
    )
