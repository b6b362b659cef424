"""Markdown formatting helpers for reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from foldwright.sources.workspace import utc_now_iso


def report(title: str, status: str, sections: Mapping[str, str]) -> str:
    """Render a report with a status line and one heading per section."""
    parts = [f"# {title}", f"Status: **{status}**, as of {utc_now_iso()}"]
    parts += [f"## {heading}\n\n{body}" for heading, body in sections.items()]
    return "\n\n".join(parts) + "\n"


def table(rows: Sequence[Mapping[str, Any]]) -> str:
    """Render records as a table. All records must have the same keys in the same order."""
    if not rows:
        return "None."
    lines = [
        list(rows[0]),
        ["---"] * len(rows[0]),
        *(map(_format_value, row.values()) for row in rows),
    ]
    return "\n".join(f"| {' | '.join(cells)} |" for cells in lines)


def bullet_list(record: Mapping[str, Any]) -> str:
    """Render a record as a bullet list."""
    items = (
        f"- {name.replace('_', ' ')}: {_format_value(value)}"
        for name, value in record.items()
    )
    return "\n".join(items) or "None."


def _format_value(value: Any) -> str:
    if value is None:
        return "unknown"
    if isinstance(value, bool):
        return "yes" if value else "no"
    if isinstance(value, float):
        return f"{value:.6f}"
    if isinstance(value, list | tuple):
        return ", ".join(map(_format_value, value))
    return " ".join(str(value).replace("|", "\\|").splitlines())
