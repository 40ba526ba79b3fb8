"""Reference SQL (DuckDB dialect) that states what several jobs return, for testing them.

Each ``<name>.sql`` file beside this module is the body of one query; ``@WS@`` and ``@VOWELS@``
stand for the white-space and accented-vowel classes of :mod:`revuelens.functions`. It may use the shared
views of ``review_base.sql`` (kept reviews, their targets and splits), which are prepended as
common table expressions; the raw tables are expected as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

from revuelens.functions.text import WHITESPACE
from revuelens.functions.text_counts import ACCENTED_VOWELS

_HERE = Path(__file__).parent
# Character classes shared with the Spark expressions, so both engines tokenise alike.
_PLACEHOLDERS = {"@WS@": WHITESPACE, "@VOWELS@": ACCENTED_VOWELS}


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "review_base")


def _read(name: str) -> tuple[list[str], str]:
    """(names the query uses, its body without the ``-- uses:`` line)."""
    body = (_HERE / f"{name}.sql").read_text().strip().rstrip(";")
    for key, value in _PLACEHOLDERS.items():
        body = body.replace(key, value)
    lines = body.splitlines()
    if lines and lines[0].startswith("-- uses:"):
        used = [u.strip() for u in lines[0][len("-- uses:"):].split(",") if u.strip()]
        return used, "\n".join(lines[1:]).strip()
    return [], body


def _dependencies(name: str, seen: list[str]) -> None:
    for used in _read(name)[0]:
        if used not in seen:
            _dependencies(used, seen)
            seen.append(used)


def reference_sql(name: str) -> str:
    """The full DuckDB statement for query ``name``.

    A first line ``-- uses: a, b`` makes the queries ``a`` and ``b`` (and whatever they use)
    available as views of those names, each defined by its own file.
    """
    base = (_HERE / "review_base.sql").read_text()
    order: list[str] = []
    _dependencies(name, order)
    base = base + "".join(f",\n{u} AS (\n{_read(u)[1]}\n)" for u in order)
    body = _read(name)[1]
    if body.upper().startswith("WITH "):
        body = body[5:]
        return f"WITH {base},\n{body}"
    return f"WITH {base}\n{body}"
