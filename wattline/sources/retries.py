"""Fetching many requests in waves: whatever failed in one wave is asked for again in the next."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.session import settle

RETRIES = 3


def fetch_in_waves(requests: DataFrame, ask: Callable[[DataFrame, int], DataFrame], retries: int = RETRIES,
                   pause: float = 300.0) -> DataFrame:
    """The last answer to each of ``requests``, with ``attempts``, the number of times it was asked for.

    ``ask`` takes the open requests and the number of the attempt, from 1, and gives each request's
    columns with those of its answer, ``http_status`` among them. A status other than 200 is asked
    for again up to ``retries`` times, after ``pause`` seconds, and stops no other request. Answers are
    written as they come, since asking again may give others.
    """
    done = None
    for attempt in range(1, retries + 2):
        answers = settle(ask(requests, attempt).withColumn("attempts", F.lit(attempt)), f"answers-{attempt}")
        failed = F.coalesce(F.col("http_status") != 200, F.lit(True))
        ended = answers if attempt > retries else answers.where(~failed)
        done = ended if done is None else done.unionByName(ended)
        requests = answers.where(failed).select(*requests.columns)
        if attempt > retries or requests.isEmpty():
            break
        time.sleep(pause)
    return done
