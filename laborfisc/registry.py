"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from laborfisc.cubes import jobs as cube_jobs
from laborfisc.labour import jobs as labour_jobs
from laborfisc.plans import labour_run, revenue_run
from laborfisc.quality import jobs as quality_jobs
from laborfisc.revenue import jobs as revenue_jobs
from laborfisc.streaming import jobs as streaming_jobs

Job = Callable[..., DataFrame]


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Find a module's public functions that take `spark` and `source_dir` and return a DataFrame."""

    def is_job(function: Callable) -> bool:
        signature = inspect.signature(function)
        return (
            function.__module__ == module.__name__
            and list(signature.parameters)[:2] == ["spark", "source_dir"]
            and signature.return_annotation is DataFrame
        )

    public_members = {
        name: value for name, value in vars(module).items() if not name.startswith("_")
    }
    return {
        name: job
        for name, job in public_members.items()
        if inspect.isfunction(job) and is_job(job)
    }


_MODULES = (
    labour_run,
    labour_jobs,
    revenue_run,
    revenue_jobs,
    cube_jobs,
    quality_jobs,
    streaming_jobs,
)

JOBS = {name: job for module in _MODULES for name, job in discover_jobs(module).items()}
