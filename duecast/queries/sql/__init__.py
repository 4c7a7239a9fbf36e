"""DuckDB reference implementations of the queries. Input tables must be registered by name."""

from importlib import resources
from string import Template


def load_statement(name: str) -> str:
    """Load the named SQL statement with all subquery placeholders expanded."""
    return expand_subqueries(
        resources.files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
    )


def expand_subqueries(sql: str) -> str:
    """Replace each ``$name`` placeholder with the named statement as a subquery."""
    template = Template(sql)
    subqueries = {
        name: f"({load_statement(name)})" for name in template.get_identifiers()
    }
    return template.substitute(subqueries)


def list_statement_names() -> set[str]:
    file_names = (entry.name for entry in resources.files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in file_names if name.endswith(".sql")}
