"""Expected-result SQL for reports whose result plain SQL can state.

Each `<report>.sql` file beside this module computes one report directly from
the landed tables (registered as views under their table names) in DuckDB's
dialect. The shared fact definitions live in `_<fact>.sql` files and are
prepended as common table expressions. Tests run the SQL in DuckDB and compare
its rows with the Spark report.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
_FACT_FILES = sorted(p for p in HERE.glob("_*.sql"))


def _facts() -> dict[str, str]:
    return {p.stem[1:]: p.read_text().strip().rstrip(";") for p in _FACT_FILES}


def expected_sql(name: str) -> str:
    """Full SQL text of one report, with the facts it uses as CTEs."""
    body = (HERE / f"{name}.sql").read_text().strip().rstrip(";")
    facts = _facts()
    used: list[str] = []
    visiting: set[str] = set()

    def need(text: str) -> None:
        code = re.sub(r"--[^\n]*", "", text)
        for fact, sql in facts.items():
            if fact in used or fact in visiting or not re.search(rf"\b{fact}\b", code):
                continue
            visiting.add(fact)
            need(sql)
            used.append(fact)

    need(body)
    if not used:
        return body
    ctes = ",\n".join(f"{fact} AS (\n{facts[fact]}\n)" for fact in used)
    if body.lstrip().upper().startswith("WITH "):
        return f"WITH {ctes},\n{body.lstrip()[5:]}"
    return f"WITH {ctes}\n{body}"


def expected_queries() -> dict[str, str]:
    """{report name: SQL} for every report with expected-result SQL."""
    return {p.stem: expected_sql(p.stem) for p in sorted(HERE.glob("[!_]*.sql"))}
