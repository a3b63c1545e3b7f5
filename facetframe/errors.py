"""Exceptions raised by the library."""


class InvalidRequest(ValueError):
    """A search or update request is invalid. No data was modified."""


class UnknownField(InvalidRequest):
    """A request references a field that is not in the collection's schema."""


class InvalidQuery(InvalidRequest):
    """A query string has a syntax error, or a value does not match its field's type."""


class CollectionNotFound(LookupError):
    """No committed collection exists with the given name or location."""


class UpdateFailed(RuntimeError):
    """An update was aborted before it committed. Readers still see the previous state."""


class StaleIndex(LookupError):
    """A text index was built for a different commit than the one being searched."""
