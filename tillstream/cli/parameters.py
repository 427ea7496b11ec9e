"""Parse built-in job parameters from strings, inferring each type from its default value."""

import datetime as dt
import inspect
from collections.abc import Callable, Mapping


def get_defaults(job: Callable) -> dict[str, object]:
    """Return a job's configurable parameters and their default values."""
    return {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default not in (None, parameter.empty)
    }


def parse_parameters(job: Callable, raw_values: Mapping[str, str]) -> dict[str, object]:
    """Parse a job's keyword arguments. Raises `ValueError` on an unknown name or invalid value."""
    defaults = get_defaults(job)
    if unknown := sorted(raw_values.keys() - defaults.keys()):
        raise ValueError(f"{job.__name__} takes {sorted(defaults)}, not {unknown}")
    return {
        name: _parse_as_type_of(defaults[name], text)
        for name, text in raw_values.items()
    }


def _parse_as_type_of(default: object, text: str) -> object:
    match default:
        case tuple():
            return tuple(
                _parse_as_type_of(default[0], item) for item in text.split(",")
            )
        case dt.datetime():
            timestamp = dt.datetime.fromisoformat(text)
            return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.UTC)
        case dt.date():
            return dt.date.fromisoformat(text)
        case _:
            return type(default)(text)
