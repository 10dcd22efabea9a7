"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the Spark jobs.

Each ``<query>.sql`` file sits beside the module that implements the
query and reads the input tables by name. A file may start with
``-- uses: a, b`` to read the results of other reference queries by name;
they are supplied as common table expressions.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


def sql_files(root: Path) -> dict[str, str]:
    """name -> SQL text of every .sql file under root."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(root.rglob("*.sql"))}


def _body(sql: str) -> str:
    return _USES.sub("", sql).strip()


def resolve(name: str, texts: dict[str, str]) -> str:
    """Full statement for one query, with its dependencies inlined as CTEs (dependencies first)."""
    order: list[str] = []

    def visit(n: str) -> None:
        m = _USES.search(texts[n])
        for dep in ([d.strip() for d in m.group(1).split(",")] if m else []):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _body(texts[name])
    if not order:
        return body
    # Transitive dependencies come earlier in ``order``, so every CTE can name them.
    ctes = ",\n".join(f"{d} AS (\n{_body(texts[d])}\n)" for d in order)
    if re.match(r"(?is)^with\s", body):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def reference_sql() -> dict[str, str]:
    texts = sql_files(Path(__file__).parent)
    return {name: resolve(name, texts) for name in texts}
