"""Exceptions raised by the library."""


class IntegrityError(RuntimeError):
    """A stored table violates a constraint that downstream jobs depend on."""


class LayoutError(ValueError):
    """A job tried to add data to a table that was written with a different layout."""


class ForbiddenStatement(ValueError):
    """A SQL statement accesses something other than the clean orders."""


class ForbiddenTable(ForbiddenStatement):
    """A SQL statement references a table, view or file outside the allowlist."""


class NotAQuery(ForbiddenStatement):
    """A SQL statement is not a query."""
