"""A job's options: the parameters that it takes beyond the session and the input folder."""

import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from typing import Any


def utc_time(text: str) -> datetime:
    """An ISO date or time as a zoneless time in UTC."""
    moment = datetime.fromisoformat(text)
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


# How the text of an option is read, by the type that its parameter is annotated with.
OPTION_PARSERS: dict[Any, Callable[[str], Any]] = {
    str: str,
    str | None: str,
    int: int,
    int | None: int,
    datetime: utc_time,
    timedelta: lambda days: timedelta(days=float(days)),
    Sequence[str]: lambda texts: texts.split(","),
}


def get_option_parsers(job: Callable) -> dict[str, Callable[[str], Any]]:
    """The job's options that can be given as text, each with the function that reads it."""
    _, _, *parameters = inspect.signature(job).parameters.values()
    return {
        option.name: OPTION_PARSERS[option.annotation]
        for option in parameters
        if option.annotation in OPTION_PARSERS
    }


def parse_options(job: Callable, assignments: Sequence[str]) -> dict[str, Any]:
    """Turns texts of the form NAME=VALUE into keyword arguments for the job."""
    readers, options = get_option_parsers(job), {}
    for assignment in assignments:
        name, equals, text = assignment.partition("=")
        if not equals or name not in readers:
            raise ValueError(
                f"{assignment!r} sets no option of {job.__name__}; it has {', '.join(readers) or 'none'}"
            )
        options[name] = readers[name](text)
    return options
