"""DataFrame -> DataFrame operators, each keyed by series or group columns."""
