"""Fault injection helpers that simulate a job crashing at a chosen point."""

from __future__ import annotations

from collections.abc import Callable
from unittest.mock import patch


class InjectedFailure(Exception):
    """Simulated failure that aborts a run."""


def fail_when(
    target: type, method_name: str, predicate: Callable[..., bool] = lambda *_: True
):
    """Return a patch that raises ``InjectedFailure`` when positional args satisfy ``predicate``."""
    original = getattr(target, method_name)

    def wrapper(*args, **kwargs):
        if predicate(*args):
            raise InjectedFailure
        return original(*args, **kwargs)

    return patch.object(target, method_name, wrapper)
