"""What the queries return, stated a second time as plain SQL for DuckDB. The tests compare the two.

Each file is named after its query and reads views named after the tables. A first line such as
``-- uses: landed_bars`` puts the shared definitions of that name from ``parts/`` in front of it.
"""

from __future__ import annotations

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _parts(text: str) -> list[str]:
    """The parts that a file uses, directly or not, each after those that it uses itself."""
    named = (
        text.partition("\n")[0].removeprefix(_USES_DIRECTIVE).split()
        if text.startswith(_USES_DIRECTIVE)
        else []
    )
    return list(
        dict.fromkeys(
            part
            for name in named
            for part in [*_parts(_read_sql(f"parts/{name}")), name]
        )
    )


def resolve_includes(text: str) -> str:
    """A runnable statement from one that may use shared definitions."""
    definitions = ",\n".join(
        _read_sql(f"parts/{name}").strip() for name in _parts(text)
    )
    return f"WITH\n{definitions}\nSELECT * FROM (\n{text})" if definitions else text


def statement(query: str) -> str:
    """The SQL of one query."""
    return resolve_includes(_read_sql(query))


def list_sql_queries() -> list[str]:
    """The names of the queries that have SQL."""
    return sorted(
        item.name.removesuffix(".sql")
        for item in files(__name__).iterdir()
        if item.name.endswith(".sql")
    )
