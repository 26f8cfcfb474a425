"""DuckDB statements that state what each query returns, used as test oracles.

Each ``sql/<query>.sql`` file (beside the query's code, in ``roadflow.plans``
or ``roadflow.streaming``) is one statement over the delivered tables
registered as views under their names (``detector_counts``, ``detector_stream``,
``detector_register``, ``region_codes``).  Statements may refer to the shared
common table expressions ``loaded`` (loaded rows), ``load_plan`` (per file and
date) and ``fact`` (quarter-hour fact); :func:`statement` prepends them.
"""

from __future__ import annotations

from importlib import resources

_SHARED = ("loaded_rows", "fact_rows")
_PACKAGES = ("roadflow.plans", "roadflow.streaming")


def _folders():
    return [resources.files(package).joinpath("sql") for package in _PACKAGES]


def _text(name: str) -> str:
    for folder in _folders():
        path = folder.joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise KeyError(name)


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    names = sorted(p.name[:-4] for folder in _folders() for p in folder.iterdir() if p.name.endswith(".sql"))
    return [n for n in names if n not in _SHARED]


def statement(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    shared = ",\n".join(_text(part).strip() for part in _SHARED)
    body = _text(name).strip().rstrip(";")
    if body[:4].upper() == "WITH":
        return f"WITH {shared},\n{body[4:].lstrip()}"
    return f"WITH {shared}\n{body}"
