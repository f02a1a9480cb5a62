"""Fault injection for crashing a job at a chosen commit."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from creatorloom.sources.warehouse import Transaction


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_at_commit(number: int, after: bool = False):
    """Raise ``SimulatedCrash`` just before (or ``after``) the ``number``-th warehouse commit."""
    original_commit = Transaction.commit
    commit_counter = count(1)

    def faulty_commit(transaction: Transaction) -> None:
        should_crash = next(commit_counter) == number
        if after or not should_crash:
            original_commit(transaction)
        if should_crash:
            raise SimulatedCrash

    with patch.object(Transaction, "commit", faulty_commit):
        yield
