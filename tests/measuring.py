"""Helpers for collecting the I/O and shuffle metrics of a Spark action."""

from uuid import uuid4


def collect_stage_metrics(spark, action):
    """Run the action and return the metrics for its stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # Long-running sessions evict skipped stages from the status store first. They did no work, so ignoring them is safe.
    return [
        sc._jsc.sc().statusStore().lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]


def rows_read(spark, action):
    """Return the number of rows the action reads from files."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def rows_shuffled(spark, action):
    """Return the number of rows the action shuffles."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def rows_moved(spark, action):
    """Return the total number of rows the action shuffles or writes."""
    return sum(
        stage.shuffleWriteRecords() + stage.outputRecords()
        for stage in collect_stage_metrics(spark, action)
    )


def bytes_shuffled(spark, action):
    """Return the number of bytes the action shuffles."""
    return sum(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
    )
