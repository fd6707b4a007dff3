"""Measure the cost of Spark queries from the event log."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

from feedmart.schemas import TABLES
from tests.builders import configured

_TABLE_PATH_PATTERN = re.compile(rf"/({'|'.join(TABLES)})(?:/\d+-|\.parquet)")


@dataclass
class QueryCost:
    """Executed query plans and their aggregated metrics."""

    plans: dict[int, dict] = field(default_factory=dict)
    totals: Counter[int] = field(default_factory=Counter)
    rows_shuffled: int = 0

    def nodes(self, prefix: str, root: dict | None = None) -> list[dict]:
        """Return plan nodes whose names start with ``prefix``, optionally limited to the subtree at ``root``."""
        plan_nodes = [root] if root else list(self.plans.values())
        for node in plan_nodes:
            plan_nodes += node["children"]
        return [node for node in plan_nodes if node["nodeName"].startswith(prefix)]

    def scans(self, table: str) -> list[dict]:
        """Return the file scan nodes for a table."""
        return [
            node
            for node in self.nodes("Scan parquet")
            if _extract_table_name(node["metadata"]["Location"]) == table
        ]

    def writes(self, table: str) -> list[dict]:
        """Return the write nodes for a table."""
        return [
            node
            for node in self.nodes("Execute InsertInto")
            if _extract_table_name(node["simpleString"]) == table
        ]

    def rows(self, nodes: list[dict]) -> int:
        """Sum the output rows of the given nodes. A scan counts all rows in the row groups it did not skip."""
        metrics = (
            metric
            for node in nodes
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        )
        return sum(
            self.totals[accumulator_id]
            for accumulator_id in {metric["accumulatorId"] for metric in metrics}
        )

    def rows_read(self, table: str) -> int:
        """Return the number of rows read from a table."""
        return self.rows(self.scans(table))

    def rows_written(self, table: str) -> int:
        """Return the number of rows written to a table."""
        return self.rows(self.writes(table))


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[QueryCost]:
    """Yield a ``QueryCost`` that is populated when the context exits. The event log is written to ``folder``."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    cost = QueryCost()
    log_name = f"_log{uuid4().hex}"
    spark_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_args = (
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        spark_conf,
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        *listener_args, context.hadoopConfiguration()
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        with configured(spark, maxMetadataStringLength=1000):
            yield cost
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / log_name).read_text().split("\n")[:-1]):
        if "sparkPlanInfo" in event:
            cost.plans[event["executionId"]] = event["sparkPlanInfo"]
        elif event["Event"].endswith("DriverAccumUpdates"):
            cost.totals.update(dict(event["accumUpdates"]))
        elif (
            event["Event"] == "SparkListenerTaskEnd"
            and event["Task End Reason"]["Reason"] == "Success"
        ):
            updates = (
                entry
                for entry in event["Task Info"]["Accumulables"]
                if entry.get("Metadata") == "sql"
            )
            cost.totals.update({entry["ID"]: int(entry["Update"]) for entry in updates})
            cost.rows_shuffled += event["Task Metrics"]["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]


def _extract_table_name(text: str) -> str | None:
    match = _TABLE_PATH_PATTERN.search(text)
    return match and match[1]
