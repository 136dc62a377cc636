"""Names for added columns."""

from __future__ import annotations


def free_names(columns: list[str], wanted: list[str]) -> list[str]:
    """The ``wanted`` names, each with as many underscores after it as it takes to clash with none of ``columns``."""
    taken = {c.lower() for c in columns}
    return [next(x for x in (name + "_" * k for k in range(len(taken) + 1)) if x.lower() not in taken) for name in wanted]
