"""Plain SQL statements of what several jobs compute, for checking them on any SQL engine.

Each `<name>.sql` file beside this module states one result over the raw source
tables as views; `{silver_readings}`, `{strict_readings}` and
`{gold_patient_summary}` inside a statement stand for those statements.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The SQL text of `name`, with the silver readings statement filled in."""
    text = (_HERE / f"{name}.sql").read_text()
    for inner in ("gold_patient_summary", "silver_readings", "strict_readings"):
        marker = "{" + inner + "}"
        if marker in text:
            text = text.replace(marker, statement(inner))
    return text


def statement_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
