"""The analyses, one module per subject, each beside the DuckDB SQL that states its result.

``reference_sql(name)`` returns the SQL kept in ``plans/sql/<name>.sql``: an
independent, plain join-and-distinct statement of what the analysis of that
name returns with its default parameters, over views named after the shop
tables. The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement of the analysis ``name``; for a study, that of its manifest."""
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    if path.is_file():
        return path.read_text()
    from shoplens.plans.studies import RESULT_NAMES

    if name in RESULT_NAMES:
        return manifest_sql(RESULT_NAMES[name])
    raise KeyError(f"no SQL statement for {name!r}")


# Results whose statement is another analysis' statement with a different page.
_VARIANTS = {
    "page_first_seen_lander": ("page_first_seen", "'/lander-1'", "'/lander-1'"),
    "page_first_seen_billing": ("page_first_seen", "'/lander-1'", "'/billing-2'"),
}


def _result_sql(name: str) -> str:
    if name in _VARIANTS:
        base, old, new = _VARIANTS[name]
        return reference_sql(base).replace(old, new)
    return reference_sql(name)


def manifest_sql(result_names: list[str] | tuple[str, ...]) -> str:
    """SQL for a study's manifest: each result's name and the row count of its statement."""
    parts = [
        f"SELECT '{name}' AS result_name, (SELECT count(*) FROM ({_strip(_result_sql(name))})) AS rows"
        for name in result_names
    ]
    return "\nUNION ALL\n".join(parts)


def _strip(sql: str) -> str:
    lines = [line for line in sql.splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def reference_sql_names() -> list[str]:
    """Names of all analyses that have a SQL statement; a study has one if all its results do."""
    from shoplens.plans.studies import RESULT_NAMES

    folder = resources.files(__package__).joinpath("sql")
    files = [p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql")]
    with_statement = {*files, *_VARIANTS}
    return sorted([*files, *(study for study, results in RESULT_NAMES.items() if with_statement.issuperset(results))])
