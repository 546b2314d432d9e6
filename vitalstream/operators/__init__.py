"""DataFrame operators: decode, windows, alerts, validation, archive, alert store."""
