"""Registry of the reference SQL kept beside each job (``<NAME>_SQL``)."""

from __future__ import annotations

import importlib

MODULES = [ "series"]


def oracle_queries() -> dict[str, str]:
    out = {}
    for name in MODULES:
        mod = importlib.import_module(f"berthline.plans.{name}")
        for attr, value in vars(mod).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str) and attr.isupper():
                out[attr[:-4].lower()] = value
    return out
