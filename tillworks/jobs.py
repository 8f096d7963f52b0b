"""Job registry. A job is a function in a job module whose first parameters are ``spark`` and ``data_dir``."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame

JOB_MODULES = {
    "tillworks.plans": (
        "reports",
        "views",
        "insights",
        "baskets",
        "estimates",
        "predictions",
        "ordering",
        "products",
        "loading",
        "audits",
        "deletes",
        "extracts",
        "housekeeping",
    ),
    "tillworks.streaming": ("orders", "products", "revenue"),
}


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(
    *(
        import_module(f"{package}.{name}")
        for package, names in JOB_MODULES.items()
        for name in names
    )
)


def load_reference_queries() -> dict[str, str]:
    """Load the DuckDB reference query for each job with an exact expected result, assuming default arguments."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in JOB_MODULES
        for file in sorted((resources.files(package) / "sql").iterdir(), key=str)
    }
