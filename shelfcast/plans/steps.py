"""Run job steps with retries and track their completion."""

import logging
import time
from collections.abc import Callable
from datetime import datetime
from typing import Self

from pyspark.sql import SparkSession

from shelfcast.sources.files import Folder

logger = logging.getLogger(__name__)

MAX_RETRIES = 3
RETRY_WAIT_CONF = "spark.shelfcast.retryWaitSeconds"


class StepLog:
    """A run's step completion markers, stored alongside its tables so that a restart can resume.

    Steps must be idempotent: a job may stop after a step has published its table but before its
    completion marker is written.
    """

    def __init__(self, spark: SparkSession, output_dir: str, run: str) -> None:
        self._marks = Folder(spark, f"{output_dir}/_runs/{run}")
        self._wait_seconds = float(spark.conf.get(RETRY_WAIT_CONF, "1"))

    @classmethod
    def of_run(
        cls, spark: SparkSession, output_dir: str, job_name: str, run_time: datetime
    ) -> Self:
        """Return the step log for the given job and run time."""
        return cls(spark, output_dir, f"{job_name}-{run_time:%Y%m%dT%H%M%S}")

    def finished(self) -> list[str]:
        """Return the names of this run's completed steps."""
        return self._marks.names()

    def run(self, step: str, action: Callable[[], object]) -> None:
        """Run the step unless already completed, retrying up to ``MAX_RETRIES`` times.

        Retries use exponential backoff.
        """
        if step in self.finished():
            logger.info("step %s is already finished", step)
            return
        start_time = time.monotonic()
        for attempt in range(MAX_RETRIES + 1):
            try:
                action()
                break
            except Exception:
                if attempt == MAX_RETRIES:
                    raise
                logger.warning(
                    "step %s failed and will be retried", step, exc_info=True
                )
                time.sleep(self._wait_seconds * 2**attempt)
        self._marks.create_text(step, "finished")
        logger.info(
            "step %s finished in %.1f seconds", step, time.monotonic() - start_time
        )
