"""Simulate executor loss by dropping shuffle outputs while jobs run."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from threading import Event

from py4j.protocol import Py4JJavaError


@contextmanager
def losing_shuffle_outputs(spark, every_seconds=0.3):
    """Drop half the map outputs of each completed shuffle once, and yield the affected shuffle IDs.

    Downstream tasks may be mid-read, so some see the original outputs and some the recomputed ones.
    """
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = env.mapOutputTracker()
    block_manager_id = env.blockManager().shuffleServerId()

    def get_shuffle_ids():
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def drop_map_outputs():
        while not stop_event.wait(every_seconds):
            for shuffle_id in get_shuffle_ids() - preexisting_ids - affected_ids:
                # Spark may clean up a shuffle at any moment.
                with suppress(Py4JJavaError):
                    if tracker.findMissingPartitions(shuffle_id).get().isEmpty():
                        affected_ids.add(shuffle_id)
                        for map_index in range(
                            0, tracker.getNumAvailableOutputs(shuffle_id), 2
                        ):
                            tracker.unregisterMapOutput(
                                shuffle_id, map_index, block_manager_id
                            )

    preexisting_ids = get_shuffle_ids()
    affected_ids = set()
    stop_event = Event()
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(drop_map_outputs)
        try:
            yield affected_ids
        finally:
            stop_event.set()
        future.result()
