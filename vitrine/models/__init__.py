"""Pluggable model interfaces.

Operators take a *loader*: a picklable, zero-argument function that returns the model. It is called
once per non-empty task, so weights and connections are never serialized with the query plan.
A model takes a batch of inputs and returns one output per input. The default models run offline.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Protocol

from numpy.typing import ArrayLike

Message = Mapping[str, str]
Request = str | Sequence[Message]

TokenCounter = Callable[[Sequence[str]], Sequence[int]]
Embedder = Callable[[Sequence[str]], ArrayLike]
Classifier = Callable[[Sequence[str]], Sequence[str]]


class Generator(Protocol):
    """Generates completions for prompts or lists of ``{"role": ..., "content": ...}`` messages."""

    def __call__(
        self, requests: Sequence[Request], **options: object
    ) -> Sequence[str | Sequence[str]]:
        """Return a completion or a list of candidates for each request. Only the first candidate is used."""
