"""Reference SQL for the jobs, written for DuckDB over the raw tables as views.

Each ``sql/<name>.sql`` file states what one job returns, independently of the Spark
code. A first line ``-- uses: a, b`` makes other files available to it as common table
expressions, so shared layers are written once. A first line ``-- runs: a, b`` asks
for those layers once per run of a two-run job: the first run sees rows loaded before
2025-09-01 and runs as of that day, the second sees everything as of 2026-03-01; the
file refers to them as ``a_r1`` and ``a_r2``. ``@AS_OF_DATE@`` and ``@AS_OF_YEAR@``
stand for the run date.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
RAW_TABLES = ("raw_stations", "raw_bikes", "raw_users", "raw_rentals")

# The two runs of a two-run job: suffix, run date, and the load-time cut (None for all rows).
RUNS = (("_r1", "2025-09-01", "2025-09-01 00:00:00+00"), ("_r2", "2026-03-01", None))
FULL_RUN = ("", "2026-03-01", None)


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def _header(text: str, tag: str) -> list[str]:
    for line in text.lstrip().splitlines()[:2]:
        if line.startswith(f"-- {tag}:"):
            return [u.strip() for u in line[len(f"-- {tag}:"):].split(",") if u.strip()]
    return []


def _dependencies(name: str, seen: list[str]) -> None:
    for dep in _header(_read(name), "uses"):
        if dep not in seen:
            _dependencies(dep, seen)
            seen.append(dep)


def _rename(text: str, names: list[str], suffix: str) -> str:
    for n in sorted(names, key=len, reverse=True):
        text = re.sub(rf"\b{n}\b", f"{n}{suffix}", text)
    return text


def _ctes(name: str, run: tuple[str, str, str | None]) -> list[str]:
    """CTE definitions of ``name`` and everything it uses, for one run."""
    suffix, as_of, cutoff = run
    deps: list[str] = []
    _dependencies(name, deps)
    layers = deps + [name]
    renamed = layers + (list(RAW_TABLES) if cutoff else [])
    out = []
    if cutoff:
        for t in RAW_TABLES:
            out.append(f"{t}{suffix} AS (SELECT * FROM {t} WHERE _load_timestamp < TIMESTAMPTZ '{cutoff}')")
    for layer in layers:
        body = _read(layer).replace("@AS_OF_DATE@", as_of).replace("@AS_OF_YEAR@", as_of[:4])
        if suffix:
            body = _rename(body, renamed, suffix)
        out.append(f"{layer}{suffix} AS (\n{body}\n)")
    return out


@cache
def reference_sql(name: str) -> str:
    """The self-contained SQL of ``name``, with every layer it uses inlined as a CTE."""
    body = _read(name).replace("@AS_OF_DATE@", FULL_RUN[1]).replace("@AS_OF_YEAR@", FULL_RUN[1][:4])
    deps: list[str] = []
    _dependencies(name, deps)
    ctes: list[str] = []
    seen: set[str] = set()
    # Layers needed once per run, by this file or any file it uses, come first.
    for f in [*deps, name]:
        for layer in _header(_read(f), "runs"):
            for run in RUNS:
                for c in _ctes(layer, run):
                    key = c.split(" AS (", 1)[0]
                    if key not in seen:
                        seen.add(key)
                        ctes.append(c)
    for d in deps:
        c = _ctes(d, FULL_RUN)[-1]
        key = c.split(" AS (", 1)[0]
        if key not in seen:
            seen.add(key)
            ctes.append(c)
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n)"
