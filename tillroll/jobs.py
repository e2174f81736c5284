"""Registry of built-in jobs. Each takes a SparkSession and a source, and returns a DataFrame."""

import inspect
from collections.abc import Callable, Mapping
from dataclasses import asdict, replace
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame

from tillroll.analytics import queries as analytics
from tillroll.learning import queries as learning
from tillroll.models import queries as models
from tillroll.models import steps
from tillroll.plans import queries as plans
from tillroll.quality import queries as quality
from tillroll.sources import queries as sources
from tillroll.streaming import queries as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        plans,
        sources,
        models,
        steps,
        quality,
        analytics,
        streaming,
        learning,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Parsers for option strings, keyed by the parameter's type annotation.
_OPTION_PARSERS: dict[Any, Callable[[str], Any]] = {
    bool: lambda value: bool(("false", "true").index(value.lower())),
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    float: float,
    int: int,
    str: str,
    str | None: str,
}


class OptionError(ValueError):
    """Raised when a job receives an unknown option or an invalid value."""


def get_job_options(job: str) -> dict[str, inspect.Parameter]:
    """Return a job's optional parameters that can be parsed from strings.

    Each field of its `rules` parameter is exposed as a separate option.
    """
    options = dict(list(inspect.signature(JOBS[job]).parameters.items())[2:])
    if rules_param := options.get("rules"):
        for name, value in asdict(rules_param.default).items():
            options[name] = rules_param.replace(
                name=name, default=value, annotation=str
            )
    return {
        name: option
        for name, option in options.items()
        if option.annotation in _OPTION_PARSERS
    }


def parse_options(job: str, raw_options: Mapping[str, str]) -> dict[str, Any]:
    """Parse option strings into keyword arguments for a job."""
    parameters = inspect.signature(JOBS[job]).parameters
    options = get_job_options(job)
    kwargs = {}
    for name, raw_value in raw_options.items():
        if name not in options:
            raise OptionError(
                f"{job} has no option {name}; it has {', '.join(options) or 'none'}"
            )
        if name not in parameters:
            rules = kwargs.get("rules", parameters["rules"].default)
            kwargs["rules"] = replace(rules, **{name: raw_value})
            continue
        try:
            kwargs[name] = _OPTION_PARSERS[options[name].annotation](raw_value)
        except ValueError as error:
            raise OptionError(f"{raw_value!r} is not a valid {name}") from error
    return kwargs
