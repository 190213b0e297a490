"""Batch identifiers that table and topic sinks use to detect replayed writes."""

import re
import time
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Batch:
    """Identifies an idempotent write. A sink applies each batch once, even if it is replayed.

    Attributes:
        writer: name of the writing job. Concurrent jobs on one table must use different names.
        version: start time of the first attempt, in microseconds. Orders a writer's batches.
        number: the micro-batch number, if the batch comes from a stream.
    """

    writer: str
    version: int = field(default_factory=lambda: time.time_ns() // 1000)
    number: int = field(default=0, compare=False)

    def __post_init__(self):
        if not re.fullmatch(r"[^\W_]\w*", self.writer, re.ASCII):
            raise ValueError(
                f"name a writer with letters, digits and inner '_': {self.writer!r}"
            )

    @property
    def name(self) -> str:
        return f"{self.writer}-{self.version}"
