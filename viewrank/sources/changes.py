"""Write identifiers that let a sink detect replays and keep writes idempotent."""

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Change:
    """Identifies a streaming micro-batch or named batch load by writer and sequence number.

    Numbers increase monotonically per writer, so a sink only needs to track each writer's latest.
    """

    writer: str
    number: int = 0

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9._-]{1,128}", self.writer):
            raise ValueError(
                f"{self.writer!r} is not a usable name: use up to 128 letters, digits and . _ -"
            )
