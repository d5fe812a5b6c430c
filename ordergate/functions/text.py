"""Message rendering for audit descriptions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(key: Column | str) -> Column:
    """An id in plain decimal digits; a null id becomes empty text."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(key.cast("long").cast("string"), F.lit(""))


def render_message(*parts: Column | str) -> Column:
    """Concatenate parts, treating a null part as empty text.

    Plain ``concat`` would turn the whole message null when one id is null.
    """
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws("", *cols)


_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def render_template(template: str, values: dict[str, Column]) -> Column:
    """Fill ``{name}`` placeholders of a message template with id columns."""
    parts: list[Column | str] = []
    pos = 0
    for match in _PLACEHOLDER.finditer(template):
        if match.start() > pos:
            parts.append(template[pos : match.start()])
        parts.append(key_text(values[match.group(1)]))
        pos = match.end()
    if pos < len(template):
        parts.append(template[pos:])
    return render_message(*parts)
