"""Job discovery."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from velolake import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in `plans` and `streaming`, keyed by name.

    A job is a public function that takes `spark` and `data_dir` first and returns a DataFrame.
    """
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                is_job = list(signature.parameters)[:2] == [
                    "spark",
                    "data_dir",
                ] and not name.startswith("_")
                if is_job and signature.return_annotation is DataFrame:
                    jobs[name] = function
    return dict(sorted(jobs.items()))
