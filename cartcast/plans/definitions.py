"""Reference DuckDB SQL that defines the expected results of the exact queries.

The files in ``sql/`` are written for clarity rather than scale. Each file declares the definitions
it depends on in lines starting with ``-- uses:``.
"""

import re
from importlib.resources import files


def _text(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _with_dependencies(name: str) -> list[str]:
    uses_lines = re.findall(r"^-- uses: (.+)$", _text(name), re.MULTILINE)
    direct_deps = [dep for line in uses_lines for dep in line.split(", ")]
    return [
        *(resolved for dep in direct_deps for resolved in _with_dependencies(dep)),
        name,
    ]


def sql_definition(name: str) -> str:
    """Build a single SQL statement for a definition, over views named after the input tables."""
    cte_names = dict.fromkeys(_with_dependencies(name))
    ctes = ",\n".join(f"{cte} AS (\n{_text(cte)})" for cte in cte_names)
    return f"WITH {ctes}\nSELECT * FROM {name}"


def sql_after_deliveries(name: str) -> str:
    """Build SQL for a definition over the orders, lines and products with all deliveries merged."""
    merged_names = {
        "user_orders": "merged_orders",
        "prior_lines": "merged_lines",
        "products": "merged_products",
    }
    ctes = [
        f"{cte} AS MATERIALIZED ({sql_definition(cte)})"
        for cte in merged_names.values()
    ]
    aliases = [f"{table} AS (FROM {cte})" for table, cte in merged_names.items()]
    return f"WITH {', '.join(ctes)} FROM (WITH {', '.join(aliases)} FROM ({sql_definition(name)}))"


def sql_across_deliveries(name: str, state_name: str) -> str:
    """Build SQL for a definition that compares ``state_name`` before and after all deliveries."""
    before = sql_definition(state_name)
    after = sql_after_deliveries(state_name)
    return (
        f"WITH earlier AS ({before}), later AS ({after}) FROM ({sql_definition(name)})"
    )
