"""Catalog of query templates, with lookup by name and category."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from auditloom.investigations import templates


@dataclass(frozen=True)
class Template:
    function: Callable[..., DataFrame]
    category: str
    title: str

    @property
    def name(self) -> str:
        return self.function.__name__

    @property
    def description(self) -> str:
        return inspect.getdoc(self.function).splitlines()[0]

    @property
    def parameters(self) -> list[str]:
        return list(inspect.signature(self.function).parameters)[1:]

    def run(self, events: DataFrame, **values) -> DataFrame:
        """Run the template with the subset of `values` it accepts. Values are never interpolated into SQL."""
        return self.function(
            events, **{name: values[name] for name in self.parameters if name in values}
        )


TEMPLATES = (
    Template(templates.failed_logins, "security", "Sign-ins and refused calls"),
    Template(templates.privilege_escalation, "security", "Role assumptions and grants"),
    Template(templates.unusual_api_calls, "security", "Rare actions"),
    Template(templates.resource_creation, "operations", "New resources"),
    Template(templates.service_usage, "operations", "Use of each service"),
    Template(templates.configuration_changes, "operations", "Changed settings"),
    Template(
        templates.timeline_reconstruction,
        "incident_response",
        "Timeline of an address or user",
    ),
    Template(templates.user_activity, "incident_response", "Totals per user"),
    Template(
        templates.anomalous_behavior, "threat_hunting", "Busy or roaming addresses"
    ),
    Template(templates.data_exfiltration, "threat_hunting", "Reads of stored data"),
)

CATEGORIES = tuple(dict.fromkeys(template.category for template in TEMPLATES))


def get_template(name: str) -> Template:
    for template in TEMPLATES:
        if template.name == name:
            return template
    raise KeyError(
        f"Unknown template {name!r}; choose from {', '.join(template.name for template in TEMPLATES)}"
    )


def select_templates(
    name: str | None = None, category: str | None = None
) -> list[Template]:
    """Return the templates, optionally filtered by name and category."""
    if category is not None and category not in CATEGORIES:
        raise KeyError(
            f"Unknown category {category!r}; choose from {', '.join(CATEGORIES)}"
        )
    candidates = TEMPLATES if name is None else [get_template(name)]
    return [
        template for template in candidates if category in (None, template.category)
    ]


def list_templates(spark: SparkSession, category: str | None = None) -> DataFrame:
    """Return the catalog as a DataFrame for use in notebooks."""
    rows = [
        (
            template.name,
            template.title,
            template.description,
            template.category,
            template.parameters,
        )
        for template in select_templates(category=category)
    ]
    schema = "template_name string, title string, description string, category string, parameters array<string>"
    return spark.createDataFrame(rows, schema)
