"""Expected-result SQL for the jobs, for DuckDB over the same tables registered as views.

Each ``<query>.sql`` states what the query of the same name returns, written directly
from the definitions (dense grids, plain window frames) rather than from the Spark plan,
so the two can be compared. ``{{ctes}}`` expands to the shared definitions in
``_ctes.sql``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The SQL text of query ``name`` with the shared definitions expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    if "{{scaled}}" in text:
        text = text.replace("{{scaled}}", (_HERE / "_scaled.sql").read_text().strip())
    if "{{features}}" in text:
        text = text.replace("{{features}}", (_HERE / "_features.sql").read_text().strip())
    if "{{feeds}}" in text:
        text = text.replace("{{feeds}}", (_HERE / "_feeds.sql").read_text().strip())
    if "{{dump}}" in text:
        text = text.replace("{{dump}}", (_HERE / "_dump.sql").read_text().strip())
    if "{{cv}}" in text:
        text = text.replace("{{cv}}", (_HERE / "_cv.sql").read_text().strip())
    if "{{ctes}}" in text:
        text = text.replace("{{ctes}}", (_HERE / "_ctes.sql").read_text().strip())
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
