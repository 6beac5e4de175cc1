"""Count the shuffle records written by an action, using the Spark event log."""

import re
import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

from candlemill.sources.task_log import TaskLog


def count_shuffled_rows(
    spark: SparkSession, base_dir: Path, action: Callable[[], object]
) -> int:
    log_dir = Path(tempfile.mkdtemp(dir=base_dir))
    with TaskLog(spark, str(log_dir)).group("work"):
        action()
    [event_log] = log_dir.glob("[!.]*")
    return sum(
        map(int, re.findall(r'"Shuffle Records Written":(\d+)', event_log.read_text()))
    )
