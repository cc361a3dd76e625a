"""Every job's plan stays inside Spark: no Python UDF and no Cartesian
product or nested-loop join."""

import importlib
import inspect
import pkgutil

import pytest

import martforge.jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def all_jobs():
    out = []
    for info in pkgutil.iter_modules(martforge.jobs.__path__):
        module = importlib.import_module(f"martforge.jobs.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                out.append((f"{info.name}.{name}", fn))
    return sorted(out)


JOBS = all_jobs()


def test_every_query_area_has_jobs():
    assert len(JOBS) >= 70


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_plan_has_no_python_or_cartesian_step(spark, sf0001, name, job):
    df = job(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word}"
    assert df.limit(1).collect() is not None
