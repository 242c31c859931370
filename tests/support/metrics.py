"""Helpers for collecting Spark stage metrics for an action."""

from __future__ import annotations

from collections.abc import Callable


def measure_rows_read_by_stage(spark, action: Callable[[], object]) -> list[int]:
    """Run the action and return the number of rows each stage reads from files."""
    return _collect_stage_metric(spark, action, "inputRecords")


def measure_rows_shuffled_by_stage(spark, action: Callable[[], object]) -> list[int]:
    """Run the action and return the number of shuffle records each stage writes."""
    return _collect_stage_metric(spark, action, "shuffleWriteRecords")


def _collect_stage_metric(
    spark, action: Callable[[], object], metric: str
) -> list[int]:
    jvm_context = spark.sparkContext._jsc.sc()
    empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def get_recent_stage_metrics() -> dict[int, int]:
        jvm_context.listenerBus().waitUntilEmpty()
        stage_seq = (
            jvm_context.statusStore()
            .stageList(None, False, False, empty_quantiles, [])
            .take(200)
        )
        stages = map(stage_seq.apply, range(stage_seq.size()))
        return {
            s.stageId(): getattr(s, metric)() for s in stages if s.numCompleteTasks()
        }

    last_stage_id = max(get_recent_stage_metrics(), default=-1)
    action()
    return [
        row_count
        for stage_id, row_count in get_recent_stage_metrics().items()
        if stage_id > last_stage_id
    ]
