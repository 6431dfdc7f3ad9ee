"""Fault injection for simulating a crash partway through a job."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch


class Interrupted(Exception):
    pass


@contextmanager
def interrupt(
    owner: object, function_name: str, after_calls: int = 0, times: float = math.inf
) -> Iterator[None]:
    """Patch a function to run normally for `after_calls` calls, then raise `Interrupted` on the next `times` calls."""
    original = getattr(owner, function_name)
    call_counter = count()

    def failing_wrapper(*args, **kwargs):
        if 0 <= next(call_counter) - after_calls < times:
            raise Interrupted
        return original(*args, **kwargs)

    with patch.object(owner, function_name, failing_wrapper):
        yield
