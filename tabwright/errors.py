"""Exceptions raised for invalid job input."""


class InputError(ValueError):
    """The input is missing or does not match the expected schema."""


class LeakageError(ValueError):
    """A feature list includes a column that leaks the target."""


class DataError(ValueError):
    """The input contains data that the job cannot process."""
