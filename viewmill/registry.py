"""Registry of named queries, which take a session and an input location and return a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from viewmill.ml import queries as models
from viewmill.ml import steps as model_steps
from viewmill.plans.audiences import queries as audiences
from viewmill.plans.catalog import queries as catalog
from viewmill.plans.consent import queries as consent
from viewmill.plans.identity import queries as identity
from viewmill.plans.lookups import extracts, fields, matches, saved, totals
from viewmill.plans.profiles import queries as profiles
from viewmill.plans.quality import queries as quality
from viewmill.plans.usage import queries as usage
from viewmill.plans.viewing import queries as viewing

_QUERY_MODULES = (
    *(profiles, audiences, consent, viewing, catalog, identity, usage, quality),
    *(models, model_steps),
    *(extracts, fields, totals, matches, saved),
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all named queries, keyed by function name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
