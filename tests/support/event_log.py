"""Read a session's executed plans and shuffle metrics from the Spark event log."""

import json
from collections.abc import Callable, Iterator
from pathlib import Path

from pyspark import SparkContext

_UNNEEDED_EVENTS = [
    *(
        f"SparkListener{name}"
        for name in ("TaskStart", "TaskEnd", "StageSubmitted", "JobStart")
    ),
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


def _iter_operators(node: dict) -> Iterator[str]:
    yield node["nodeName"]
    for child in node["children"]:
        yield from _iter_operators(child)


class EventLog:
    def __init__(self, log_dir: Path):
        self._folder = log_dir
        self._position = 0
        self.settings = {
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(log_dir),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(_UNNEEDED_EVENTS),
            "spark.sql.ui.explainMode": "simple",
        }

    def new_plans(self) -> list[list[str]]:
        """Return the operator names of each plan executed since the last call."""
        SparkContext.getOrCreate()._jsc.sc().listenerBus().waitUntilEmpty()
        with next(self._folder.glob("local-*")).open("rb") as log:
            log.seek(self._position)
            lines = [line for line in log if line.endswith(b"\n")]
        self._position += sum(map(len, lines))
        start_events = (
            json.loads(line) for line in lines if b"SQLExecutionStart" in line[:100]
        )
        return [list(_iter_operators(event["sparkPlanInfo"])) for event in start_events]

    def rows_shuffled(self, action: Callable[[], object]) -> int:
        """Run ``action`` and return the total number of shuffle records written by its stages."""
        listener_bus = SparkContext.getOrCreate()._jsc.sc().listenerBus()
        path = next(self._folder.glob("local-*"))
        listener_bus.waitUntilEmpty()
        start_offset = path.stat().st_size
        action()
        listener_bus.waitUntilEmpty()
        with path.open("rb") as log:
            log.seek(start_offset)
            stages = [
                json.loads(line)["Stage Info"]
                for line in log
                if b"StageCompleted" in line[:100]
            ]
        metrics = (metric for stage in stages for metric in stage["Accumulables"])
        return sum(
            metric["Value"]
            for metric in metrics
            if metric["Name"].endswith("shuffle.write.recordsWritten")
        )
