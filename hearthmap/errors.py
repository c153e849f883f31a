"""Library exceptions and parameter validation helpers."""


class InputError(ValueError):
    """Raised for invalid input data: missing columns, invalid ids or features, or too few rows."""


class SettingsError(ValueError):
    """Raised when a parameter is unknown, missing or out of range."""


def require_one_of(name: str, value: object, choices) -> None:
    """Raise SettingsError unless `value` is a string in `choices`."""
    if not isinstance(value, str) or value not in choices:
        raise SettingsError(
            f"unknown {name} {value!r}; choose from {', '.join(choices)}"
        )


def require_count(name: str, value: object, minimum: int) -> None:
    """Raise SettingsError unless `value` is an integer of at least `minimum`."""
    if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
        raise SettingsError(
            f"{name} must be a whole number of at least {minimum}, not {value!r}"
        )
