"""Fault injection for simulating interrupted jobs and storage failures."""

from contextlib import contextmanager
from unittest import mock


class InjectedFailure(Exception):
    pass


@contextmanager
def failing(owner, method: str, after: int = 0, times: float = float("inf"), **mocking):
    """Patch a method to succeed for ``after`` calls, then raise for the next ``times`` calls. Yields the mock."""
    original = getattr(owner, method)

    def call_or_fail(*args, **kwargs):
        if after < mock_method.call_count <= after + times:
            raise InjectedFailure(method)
        return original(*args, **kwargs)

    with mock.patch.object(
        owner, method, side_effect=call_or_fail, **mocking
    ) as mock_method:
        yield mock_method
