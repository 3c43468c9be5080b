"""Exception raised when an iterative fit fails to converge."""

from __future__ import annotations


class ConvergenceError(RuntimeError):
    def __init__(self, algorithm: str, iterations: int) -> None:
        super().__init__(f"{algorithm} did not converge in {iterations} iterations")
