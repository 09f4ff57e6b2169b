"""Reading physical plans."""

import re
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

_UNPARTITIONED_WINDOW = re.compile(
    r"windowspecdefinition\((specifiedwindowframe|[^,]* NULLS )"
)


def get_physical_plan(frame):
    """What ``explain`` prints. Capturing that output would mix up the plans of parallel threads."""
    explain = frame.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(frame._jdf.queryExecution(), "formatted")


def get_pushed_filters(plan):
    """The filters of each file scan in a plan; empty for a scan of everything."""
    scans = re.findall(r"\) Scan parquet.*?ReadSchema", plan, re.DOTALL)
    return ["".join(re.findall(r"PushedFilters: (.*)", scan)) for scan in scans]


def get_shuffles(plan):
    """The description of each shuffle in a plan: the columns that it moves, and by which key."""
    return re.findall(r"\) Exchange\n(Input.*\nArguments.*)", plan)


def assert_scales(frame):
    """No all-pairs join, no row-by-row or repeated Python, and no window over a whole table."""
    plan = get_physical_plan(frame)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    assert plan.count(") ArrowEvalPython") <= 1
    assert not _UNPARTITIONED_WINDOW.search(plan)


@contextmanager
def watching_plans(look):
    """Call ``look`` with every frame just before it is checkpointed or written as Parquet."""
    checkpoint = DataFrame.checkpoint
    parquet = DataFrameWriter.parquet

    def watched_checkpoint(frame):
        look(frame)
        return checkpoint(frame)

    def watched_parquet(writer, *arguments, **options):
        look(writer._df)
        return parquet(writer, *arguments, **options)

    with patch.object(DataFrame, "checkpoint", watched_checkpoint):
        with patch.object(DataFrameWriter, "parquet", watched_parquet):
            yield


def capture_job_plans(job):
    """The plans of all that a job checkpoints, writes and returns, as one text."""
    plans = []
    with watching_plans(lambda frame: plans.append(get_physical_plan(frame))):
        result = job()
    return "\n".join(
        [*plans, get_physical_plan(result)] if isinstance(result, DataFrame) else plans
    )
